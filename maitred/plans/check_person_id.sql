-- Person ids that are not six ASCII digits, a slash and four ASCII digits.
SELECT person_id FROM person WHERE NOT regexp_full_match(person_id, '[0-9]{6}/[0-9]{4}')
