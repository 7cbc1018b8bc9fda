WITH members AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS support FROM basket_members)
SELECT
  own.product_id,
  partner.product_id AS partner_id,
  row_number() OVER (
    PARTITION BY own.product_id ORDER BY count(*) DESC, partner.product_id
  )::INTEGER AS place,
  count(*) AS pair_count,
  pair_count / own.support AS confidence,
  confidence / (partner.support / (SELECT count(DISTINCT invoiceno) FROM members)) AS lift
FROM members AS own
JOIN members AS partner
  ON own.invoiceno = partner.invoiceno AND own.product_id <> partner.product_id
GROUP BY own.product_id, own.support, partner.product_id, partner.support
HAVING pair_count >= 3
QUALIFY place <= 5
