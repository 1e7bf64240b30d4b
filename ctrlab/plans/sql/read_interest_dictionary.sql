-- Trimmed interest dictionary.
SELECT trim(code) AS code, trim(label) AS label FROM interest_codes
