WITH RECURSIVE accounts AS (
    SELECT id, regexp_replace(cpf, '[^0-9]', '', 'g') AS digits, lower(trim(email, ' ')) AS address
    FROM shop_customers
    WHERE id IS NOT NULL
),
identifiers AS (
    SELECT id, digits AS identifier FROM accounts WHERE len(digits) = 11 AND digits <> repeat(digits[1], 11)
    UNION
    SELECT id, address FROM accounts WHERE contains(address, '@')
),
links AS (SELECT DISTINCT a.id, b.id AS other FROM identifiers a JOIN identifiers b USING (identifier)),
reach(id, other) AS (
    SELECT id, id FROM accounts
    UNION
    SELECT r.id, l.other FROM reach r JOIN links l ON l.id = r.other
)
SELECT id AS id_cliente, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY id
