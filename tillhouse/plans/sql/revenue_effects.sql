WITH months AS (
  SELECT
    month_id,
    lag(month_id) OVER (ORDER BY month_id) AS previous,
    sum(amount) AS revenue,
    ifnull(sum(amount) FILTER (is_return), 0) AS returned,
    ifnull(sum(amount) FILTER (is_return IS NOT TRUE AND (quantity <= 0 OR product_id = -1)), 0) AS other
  FROM sales
  GROUP BY month_id
), bought AS (
  SELECT month_id, product_id, sum(quantity) AS units, sum(amount)::DOUBLE AS paid, paid / units AS price
  FROM sales
  WHERE is_purchase AND product_id <> -1
  GROUP BY month_id, product_id
), before AS (
  SELECT bought.* REPLACE (months.month_id AS month_id)
  FROM bought JOIN months ON months.previous = bought.month_id
), products AS (
  SELECT
    month_id,
    sum((bought.units - before.units) * before.price) AS volume_effect,
    sum((bought.price - before.price) * bought.units) AS price_effect,
    sum(CASE WHEN before.paid IS NULL THEN bought.paid WHEN bought.paid IS NULL THEN -before.paid END)
      AS assortment_effect
  FROM bought FULL JOIN before USING (month_id, product_id)
  GROUP BY month_id
), effects AS (
  SELECT
    later.month_id, volume_effect, price_effect, assortment_effect,
    later.returned - earlier.returned AS returns_effect,
    later.other - earlier.other AS unknown_effect,
    later.revenue - earlier.revenue AS revenue_change
  FROM months AS later
  JOIN months AS earlier ON earlier.month_id = later.previous
  LEFT JOIN products ON products.month_id = later.month_id
)
SELECT
  month_id,
  if(round(COLUMNS('.*_effect|.*_change'), 2) <> 0, COLUMNS('.*_effect|.*_change'), 0)::DOUBLE AS '\0'
FROM effects
