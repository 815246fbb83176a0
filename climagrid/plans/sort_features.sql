-- Features ranked within their tile by latitude, then longitude.
SELECT tileset, z, x, y, layer, lon, lat,
       rank() OVER (PARTITION BY tileset, z, x, y ORDER BY lat, lon) AS pos
FROM (SELECT tileset, z, x, y, layer, data_1c_mid, data_1_5c_mid, data_2c_mid, data_2_5c_mid, data_3c_mid,
       360.0 * ((x + (x0 + x1) / 2.0 / extent) / pow(2, z)) - 180 AS lon,
       degrees(atan(sinh(pi() * (1 - 2 * ((y + (y0 + y1) / 2.0 / extent) / pow(2, z)))))) AS lat
       FROM tile_feats)
