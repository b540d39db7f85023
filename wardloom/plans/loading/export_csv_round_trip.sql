SELECT * FROM admissions
