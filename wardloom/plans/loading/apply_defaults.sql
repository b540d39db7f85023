SELECT row_id,
       if(list_contains(omitted_columns, 'admission_date'), received_at, admission_date) AS admission_date,
       if(list_contains(omitted_columns, 'discharge_date'), NULL, discharge_date) AS discharge_date,
       coalesce(list_contains(omitted_columns, 'admission_date'), false) AS defaulted
FROM staged_admissions
