-- uses: clean_sales
-- Each category's share of a county's litres, compared with its share in the state.
WITH totals AS (SELECT upper(county) AS county, category_name, sum(volume_liters) AS total_liters
                FROM clean_sales WHERE county IS NOT NULL AND category_name IS NOT NULL AND volume_liters IS NOT NULL
                GROUP BY ALL),
shares AS (SELECT *, 100 * total_liters / nullif(sum(total_liters) OVER (PARTITION BY county), 0) AS share_pct,
                  100 * sum(total_liters) OVER (PARTITION BY category_name)
                      / nullif(sum(total_liters) OVER (), 0) AS state_share_pct FROM totals)
SELECT *, share_pct / nullif(state_share_pct, 0) AS preference FROM shares
