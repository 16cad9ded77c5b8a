WITH RECURSIVE lines AS (
  SELECT DISTINCT invoice_no, product_code AS product FROM invoices WHERE total_cases > 0 AND product_code IS NOT NULL
), baskets AS (SELECT count(DISTINCT invoice_no) AS total FROM lines),
single AS (
  SELECT product, count(*) / any_value(total) AS share FROM lines, baskets
  GROUP BY product HAVING count(*) * ${one_in} >= any_value(total)
), sets AS (
  -- Every set of frequent products that a basket holds, in ascending order.
  SELECT invoice_no, [product] AS products FROM lines JOIN single USING (product)
  UNION ALL
  SELECT s.invoice_no, list_append(s.products, l.product)
  FROM sets s JOIN lines l ON l.invoice_no = s.invoice_no AND l.product > s.products[-1]
  WHERE l.product IN (SELECT product FROM single)
), frequent AS (
  SELECT products, count(*) AS baskets, any_value(total) AS total FROM sets, baskets
  WHERE len(products) > 1 GROUP BY products HAVING count(*) * ${one_in} >= any_value(total)
)
SELECT products, baskets, baskets / total / product(share) AS lift
FROM (SELECT *, unnest(products) AS product FROM frequent) JOIN single USING (product)
GROUP BY products, baskets, total
