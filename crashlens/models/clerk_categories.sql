SELECT charge, charge_cat_id AS clerk_category
FROM (SELECT DISTINCT * FROM charges)
WHERE charge IS NOT NULL
GROUP BY charge, charge_cat_id
QUALIFY
  row_number() OVER (PARTITION BY charge ORDER BY count(charge_cat_id) DESC, charge_cat_id) = 1
