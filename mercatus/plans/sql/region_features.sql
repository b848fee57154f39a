-- partial: geometry
WITH f AS (SELECT unnest(features) AS f FROM region_shapes)
SELECT f.properties.sigla AS code, coalesce(f.properties.name, '') AS name, f.geometry.type AS geometry_type FROM f
