"""Registry of all jobs, keyed by name."""

from wardloom.plans.analytics.diagnoses import (
    approx_frequent_diagnosis_words,
    search_diagnoses,
)
from wardloom.plans.analytics.journeys import (
    appointments_during_stays,
    care_episodes,
    last_visit_before_admission,
    readmissions_30_days,
)
from wardloom.plans.analytics.occupancy import (
    daily_bed_census,
    free_rooms,
    room_overlap_audit,
)
from wardloom.plans.analytics.patients import (
    outpatient_only_pairs,
    patient_summary,
    shared_person_names,
)
from wardloom.plans.analytics.prices import (
    rebill_stays_at_dated_rates,
    room_rate_history,
)
from wardloom.plans.analytics.revenue import (
    approx_stay_cost_quantiles,
    revenue_rollup,
    stay_length_statistics,
)
from wardloom.plans.analytics.workload import (
    approx_distinct_patients,
    doctor_double_bookings,
    doctor_monthly_workload,
    rank_doctors_in_department,
)
from wardloom.plans.intake.jobs import (
    admit_by_natural_key,
    admit_from_appointments,
    admit_with_fallback,
    process_intake_queue,
    register_and_book,
)
from wardloom.plans.linkage.duplicates import (
    duplicate_patient_clusters,
    similar_patient_pairs,
)
from wardloom.plans.linkage.networks import doctor_referral_rank, room_contact_hops
from wardloom.plans.loading.admissions import (
    append_admissions,
    apply_defaults,
    assign_surrogate_keys,
    record_discharges,
)
from wardloom.plans.loading.appends import (
    append_csv_files,
    append_csv_to_table,
    load_drop_folders,
)
from wardloom.plans.loading.copies import (
    export_csv_round_trip,
    load_csv_export,
    sample_consistent_database,
)
from wardloom.plans.loading.deliveries import (
    bulk_load_all_or_nothing,
    load_appointments_csv,
    load_csv_deliveries,
    load_patients_csv,
    validate_database,
)
from wardloom.plans.loading.exports import import_csv_export
from wardloom.plans.loading.inbound import inbound_run
from wardloom.plans.loading.patients import append_patients, upsert_patients
from wardloom.plans.maintenance.appointments import (
    archive_appointments,
    audit_cancelled_appointments,
    cancel_building_appointments,
    cancel_for_icu_patients,
    purge_building_cancellations,
    remove_repeated_bookings,
)
from wardloom.plans.maintenance.departments import soft_delete_department
from wardloom.plans.maintenance.patients import (
    delete_orphan_patients,
    merge_duplicate_patients,
    migrate_email_domain,
)
from wardloom.plans.maintenance.rooms import (
    insert_rooms,
    project_room_budget,
    project_standard_room_budget,
    reprice_rooms,
    upsert_listed_rooms,
    upsert_rooms,
)
from wardloom.plans.maintenance.run import maintenance_run
from wardloom.plans.maintenance.storage import compact_tables, organize_tables
from wardloom.plans.maintenance.tables import (
    create_tables,
    rehearse_creation,
    rehearse_truncations,
    truncate_tables,
)
from wardloom.plans.maintenance.versions import (
    compare_databases,
    diff_database_versions,
)
from wardloom.plans.models.cancellations import predict_cancellation, score_cancellation
from wardloom.plans.models.demand import forecast_department_demand
from wardloom.plans.models.segments import segment_patients
from wardloom.plans.models.stays import (
    predict_readmission,
    predict_stay_length,
    score_readmission,
    score_stay_length,
)
from wardloom.plans.models.themes import diagnosis_themes
from wardloom.plans.quality.staged import (
    certainly_new_patients,
    check_foreign_keys,
    check_primary_keys,
    check_row_rules,
    check_unique_dni,
)
from wardloom.plans.quality.stored import check_delete_restrict, check_stored_tables
from wardloom.plans.reports.ad_hoc import run_sql
from wardloom.plans.reports.appointments import (
    appointment_details,
    busy_doctors,
    monthly_appointment_share,
    patient_visit_sequence,
)
from wardloom.plans.reports.departments import (
    active_departments,
    department_performance,
)
from wardloom.plans.reports.people import (
    patient_age_groups,
    patient_email_domains,
    patient_lookup,
    people_directory,
)
from wardloom.plans.reports.publishing import publish_reports
from wardloom.plans.reports.rooms import (
    admission_rate_by_room_type,
    admission_rate_total,
    reconciled_rate_report,
    room_lookup,
    rooms_above_type_average,
)
from wardloom.plans.synthetic.jobs import (
    generate_admissions,
    generate_appointments,
    generate_departments,
    generate_doctors,
    generate_patients,
    generate_rooms,
    populate,
    populate_by_tier,
)
from wardloom.streaming.csv_files import (
    stream_load_admissions_csv,
    watch_admission_files,
)
from wardloom.streaming.feed import (
    stream_ingest_feed,
    stream_merge_appointments,
    stream_quick_cancellations,
)
from wardloom.streaming.totals import (
    stream_department_activity,
    stream_department_revenue,
)

_ALL_JOBS = (
    # Reports
    run_sql,
    appointment_details,
    busy_doctors,
    patient_visit_sequence,
    monthly_appointment_share,
    department_performance,
    active_departments,
    people_directory,
    patient_age_groups,
    patient_email_domains,
    patient_lookup,
    publish_reports,
    rooms_above_type_average,
    room_lookup,
    admission_rate_total,
    admission_rate_by_room_type,
    reconciled_rate_report,
    # Analytics
    search_diagnoses,
    approx_frequent_diagnosis_words,
    last_visit_before_admission,
    readmissions_30_days,
    appointments_during_stays,
    care_episodes,
    free_rooms,
    room_overlap_audit,
    daily_bed_census,
    patient_summary,
    shared_person_names,
    outpatient_only_pairs,
    room_rate_history,
    rebill_stays_at_dated_rates,
    revenue_rollup,
    stay_length_statistics,
    approx_stay_cost_quantiles,
    rank_doctors_in_department,
    doctor_monthly_workload,
    doctor_double_bookings,
    approx_distinct_patients,
    # Table maintenance
    cancel_building_appointments,
    cancel_for_icu_patients,
    purge_building_cancellations,
    remove_repeated_bookings,
    audit_cancelled_appointments,
    archive_appointments,
    soft_delete_department,
    migrate_email_domain,
    delete_orphan_patients,
    merge_duplicate_patients,
    insert_rooms,
    upsert_rooms,
    upsert_listed_rooms,
    reprice_rooms,
    project_room_budget,
    project_standard_room_budget,
    maintenance_run,
    compare_databases,
    diff_database_versions,
    create_tables,
    rehearse_creation,
    truncate_tables,
    rehearse_truncations,
    compact_tables,
    organize_tables,
    # Intake requests
    admit_from_appointments,
    admit_with_fallback,
    admit_by_natural_key,
    register_and_book,
    process_intake_queue,
    # Data quality checks
    check_primary_keys,
    check_unique_dni,
    check_row_rules,
    check_foreign_keys,
    certainly_new_patients,
    check_stored_tables,
    check_delete_restrict,
    # Loading and copying
    apply_defaults,
    assign_surrogate_keys,
    append_admissions,
    record_discharges,
    export_csv_round_trip,
    load_csv_export,
    import_csv_export,
    append_csv_files,
    append_csv_to_table,
    load_drop_folders,
    sample_consistent_database,
    load_patients_csv,
    load_appointments_csv,
    validate_database,
    bulk_load_all_or_nothing,
    load_csv_deliveries,
    append_patients,
    upsert_patients,
    inbound_run,
    # Synthetic data
    populate,
    populate_by_tier,
    generate_departments,
    generate_rooms,
    generate_doctors,
    generate_patients,
    generate_appointments,
    generate_admissions,
    # Record linkage and graph analytics
    similar_patient_pairs,
    duplicate_patient_clusters,
    room_contact_hops,
    doctor_referral_rank,
    # Models
    predict_cancellation,
    score_cancellation,
    forecast_department_demand,
    segment_patients,
    predict_stay_length,
    score_stay_length,
    predict_readmission,
    score_readmission,
    diagnosis_themes,
    # Streaming
    watch_admission_files,
    stream_load_admissions_csv,
    stream_ingest_feed,
    stream_merge_appointments,
    stream_quick_cancellations,
    stream_department_activity,
    stream_department_revenue,
)

JOBS = {job.__name__: job for job in _ALL_JOBS}
