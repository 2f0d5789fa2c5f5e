"""Equivalent SQL (DuckDB dialect) for the pet jobs, over views named after the tables."""

SCAN_PETS_SQL = "SELECT * FROM pet"

PETS_BORN_BETWEEN_SQL = """
SELECT * FROM pet
WHERE birth_date BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'
   OR birth_date BETWEEN DATE '2020-12-31' AND DATE '2020-01-01'
"""

_BIRTH_DATE = ("CASE WHEN regexp_matches(trim(birth_date, ' \t\n\r\x0b\x0c'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') "
               "THEN try_strptime(trim(birth_date, ' \t\n\r\x0b\x0c'), '%Y-%m-%d')::DATE END")

PET_CONSTRAINT_VIOLATIONS_SQL = f"""
SELECT row_no, 'name_null' AS rule FROM pet_inserts WHERE name IS NULL
UNION ALL SELECT row_no, 'pet_type_null' FROM pet_inserts WHERE pet_type IS NULL
UNION ALL SELECT row_no, 'owner_null' FROM pet_inserts WHERE owner IS NULL
UNION ALL SELECT row_no, 'birth_date_invalid' FROM pet_inserts WHERE {_BIRTH_DATE} IS NULL
"""

INSERT_PET_ROWS_SQL = f"""
SELECT row_no,
       (SELECT coalesce(max(pet_id), 0) FROM pet) + row_number() OVER (ORDER BY row_no) AS pet_id,
       name, pet_type, {_BIRTH_DATE} AS birth_date, owner
FROM pet_inserts
WHERE name IS NOT NULL AND pet_type IS NOT NULL AND owner IS NOT NULL AND {_BIRTH_DATE} IS NOT NULL
"""
