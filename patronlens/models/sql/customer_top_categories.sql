-- needs: category_affinity
SELECT customer_id, names[1] AS top_category_1, names[2] AS top_category_2,
  names[3] AS top_category_3,
  scores[1] AS top_category_1_score, scores[2] AS top_category_2_score,
  scores[3] AS top_category_3_score, spends[1] AS top_category_1_spend,
  spends[2] AS top_category_2_spend, len(names) AS distinct_categories_purchased,
  ifnull(list_sum([p * ln(1 / p) FOR p IN shares]), 0) AS category_entropy,
  discounted / nullif(units, 0) AS overall_discount_item_ratio, avg_price_point
FROM (
  SELECT customer_id, list(category ORDER BY category_rank) AS names,
    list(affinity_score ORDER BY category_rank) AS scores,
    list(spend_in_category ORDER BY category_rank) AS spends,
    list(category_spend_share) FILTER (category_spend_share > 0) AS shares,
    sum(discounted_items_in_category) AS discounted, sum(units_in_category) AS units,
    avg(avg_unit_price_in_category) AS avg_price_point
  FROM category_affinity
  GROUP BY customer_id)
