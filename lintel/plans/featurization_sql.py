"""DuckDB SQL equivalents of the feature engineering jobs."""

from lintel.plans.common_sql import finite_or_null, select_priced, with_interactions

ROW_FEATURES = f"""
WITH phases AS (
    SELECT 'train' AS phase, * FROM {select_priced("listings")}
    UNION ALL SELECT DISTINCT 'inference', * REPLACE (NULL AS prix) FROM recent_listings
)
SELECT phase, id, surface_x_chambres, surface_par_chambre, ratio_chambres_bains,
    len(list_filter([piscine, ascenseur, garage, concierge, terrasse, jardin, climatisation], lambda has: has))::INT
        AS score_luxe,
    type_bien AS categorie_prix, ln(1 + prix) AS log_prix,
    {finite_or_null("prix / (surface_m2 + 1)")} AS prix_par_m2,
    CASE WHEN prix_par_m2 > -1 THEN ln(1 + prix_par_m2) END AS log_prix_par_m2
FROM {with_interactions("phases")}
"""

TEMPORAL_FEATURES = """
WITH parsed AS (
    SELECT DISTINCT id, date_annonce, try_strptime(date_annonce, '%Y-%m-%d %H:%M:%S') AS moment FROM listings
),
posted AS (
    SELECT id, CASE WHEN strftime(moment, '%Y-%m-%d %H:%M:%S') = date_annonce THEN moment END AS posted_at FROM parsed
)
SELECT id, posted_at, month(posted_at)::INT AS mois_annonce, quarter(posted_at)::INT AS trimestre,
    coalesce(isodow(posted_at) >= 6, false)::INT AS est_weekend,
    floor((epoch(max(posted_at) OVER ()) - epoch(posted_at)) / 86400)::INT AS jours_depuis_annonce
FROM posted
"""

LOCATION_PRICES = f"""
WITH places AS (
    SELECT unnest(['ville', 'region', 'global']) AS geo_level, unnest([ville, region, 'all']) AS place, prix
    FROM {select_priced("listings")}
),
fitted AS (
    SELECT geo_level, place, count(*) AS n_rows, median(prix) AS prix_median, avg(prix) AS prix_mean
    FROM places WHERE place IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN geo_level = 'ville' THEN
    rank() OVER (PARTITION BY geo_level ORDER BY prix_median DESC)
    + (count(*) OVER (PARTITION BY geo_level, prix_median) - 1) / 2 END AS price_rank
FROM fitted
"""

APPLIED_LOCATION_PRICES = f"""
WITH statistics AS ({LOCATION_PRICES})
SELECT id, coalesce(city.prix_median, overall.prix_median) AS ville_prix_median,
    coalesce(city.prix_mean, overall.prix_median) AS ville_prix_mean,
    coalesce(city.price_rank, (SELECT max(price_rank) + 1 FROM statistics), 999) AS ville_rang_prix,
    coalesce(area.prix_median, overall.prix_median) AS region_prix_median
FROM (SELECT DISTINCT * FROM recent_listings)
LEFT JOIN statistics city ON city.geo_level = 'ville' AND city.place = ville
LEFT JOIN statistics area ON area.geo_level = 'region' AND area.place = region
LEFT JOIN statistics overall ON overall.geo_level = 'global'
"""
