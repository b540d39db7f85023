SELECT * FROM patients WHERE dni IN (SELECT dni FROM intake_requests)
