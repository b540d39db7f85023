WITH verdicts AS (
    SELECT 'staged_patients' AS table_name, row_id AS row_key, verdict.*
    FROM staged_patients, LATERAL (VALUES
        ('not_null', 'dni', dni IS NULL), ('not_null', 'first_name', first_name IS NULL),
        ('not_null', 'last_name', last_name IS NULL), ('not_null', 'birth_date', birth_date IS NULL),
        ('bounds', 'dni', length(dni) > 20), ('bounds', 'first_name', length(first_name) > 50),
        ('bounds', 'last_name', length(last_name) > 50), ('bounds', 'gender', length(gender) > 1),
        ('bounds', 'email', length(email) > 100), ('check', 'gender', gender NOT IN ('M', 'F', 'O'))
    ) verdict (kind, column_name, broken)
    UNION ALL
    SELECT 'staged_admissions', row_id, verdict.*
    FROM staged_admissions, LATERAL (VALUES
        ('not_null', 'diagnosis', diagnosis IS NULL), ('not_null', 'patient_id', patient_id IS NULL),
        ('not_null', 'room_id', room_id IS NULL), ('not_null', 'doctor_id', doctor_id IS NULL),
        ('check', 'discharge_date', discharge_date < admission_date)
    ) verdict
    UNION ALL
    SELECT 'room_changes', change_id, verdict.*
    FROM room_changes, LATERAL (VALUES
        ('not_null', 'room_number', room_number IS NULL), ('not_null', 'room_type', room_type IS NULL),
        ('not_null', 'daily_rate', daily_rate IS NULL), ('bounds', 'room_number', length(room_number) > 10),
        ('bounds', 'room_type', length(room_type) > 20), ('bounds', 'daily_rate', abs(daily_rate) >= 99999999.995),
        ('check', 'room_type', room_type NOT IN ('General', 'UCI', 'Privada')),
        ('check', 'daily_rate', daily_rate <= -0.005)
    ) verdict
)
SELECT DISTINCT table_name, row_key, kind, column_name FROM verdicts WHERE broken
