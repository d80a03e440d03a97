-- Loaded contacts whose STATE is exactly 'CA'.
SELECT * FROM contact_loaded WHERE STATE = 'CA'
