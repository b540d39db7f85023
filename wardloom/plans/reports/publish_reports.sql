SELECT 'appointment_details' AS report_name, count(*) AS row_count FROM ({{appointment_details}})
UNION ALL SELECT 'rooms_above_type_average', count(*) FROM ({{rooms_above_type_average}})
UNION ALL SELECT 'busy_doctors', count(*) FROM ({{busy_doctors}})
UNION ALL SELECT 'patient_visit_sequence', count(*) FROM ({{patient_visit_sequence}})
UNION ALL SELECT 'people_directory', count(*) FROM ({{people_directory}})
UNION ALL SELECT 'department_performance', count(*) FROM ({{department_performance}})
UNION ALL SELECT 'patient_age_groups', count(*) FROM ({{patient_age_groups}})
UNION ALL SELECT 'monthly_appointment_share', count(*) FROM ({{monthly_appointment_share}})
UNION ALL SELECT 'patient_email_domains', count(*) FROM ({{patient_email_domains}})
UNION ALL SELECT 'reconciled_rate_report', count(*) FROM ({{reconciled_rate_report}})
