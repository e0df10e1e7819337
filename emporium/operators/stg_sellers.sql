SELECT * FROM stg_sellers
