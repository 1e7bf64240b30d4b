-- Trimmed carrier dictionary.
SELECT trim(code) AS code, trim(brand) AS brand, trim(operator) AS operator FROM carrier_codes
