WITH kept AS (
    SELECT * FROM sales
    QUALIFY event_id IS NULL OR row_number() OVER (
        PARTITION BY event_id
        ORDER BY received_at DESC, total DESC, event_time DESC, platform DESC, product_id DESC, product_name DESC,
                 quantity DESC, unit_price DESC, customer_id DESC, region DESC, payment_method DESC
    ) = 1
),
spellings AS (
    SELECT field, spelling, count(*) AS uses
    FROM (UNPIVOT kept ON platform, product_name, region INTO NAME field VALUE spelling)
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'product_name' AS field, product_name AS spelling, category FROM product_catalog
),
standards AS (
    SELECT field, spelling, first(spelling) OVER name AS standard, first(category) OVER name AS category
    FROM spellings
    WHERE trim(spelling, ' ') != ''
    WINDOW name AS (
        PARTITION BY field, nfc_normalize(upper(replace(trim(spelling, ' '), 'ß', 'SS')))
        ORDER BY uses DESC NULLS FIRST, spelling
    )
    QUALIFY uses IS NOT NULL
)
SELECT event_id, event_time, shop.standard AS platform, product.standard AS product_name, product.category,
       area.standard AS region, customer_id, payment_method, quantity, unit_price, total,
       [shop.standard, product.standard, area.standard] IS DISTINCT FROM [kept.platform, kept.product_name, kept.region]
           AS respelled
FROM kept
LEFT JOIN standards AS shop ON shop.field = 'platform' AND shop.spelling = kept.platform
LEFT JOIN standards AS product ON product.field = 'product_name' AND product.spelling = kept.product_name
LEFT JOIN standards AS area ON area.field = 'region' AND area.spelling = kept.region
