-- Raw card type spellings with their canonical name.
SELECT card_type AS raw_card_type, lower(regexp_replace(card_type, '^\s+|\s+$', '', 'g')) AS canonical, count(*) AS customer_count
FROM customers GROUP BY card_type
