SELECT first_name, last_name FROM doctors INTERSECT SELECT first_name, last_name FROM patients
