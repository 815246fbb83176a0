-- Feature centres in degrees from their pixel boxes, keyed to tenths.
SELECT tileset, z, x, y, layer, lon, lat, CAST(round(lon * 10) AS INTEGER) + 0 AS lon_tenths, CAST(round(lat * 10) AS INTEGER) + 0 AS lat_tenths FROM (SELECT tileset, z, x, y, layer, data_1c_mid, data_1_5c_mid, data_2c_mid, data_2_5c_mid, data_3c_mid,
       360.0 * ((x + (x0 + x1) / 2.0 / extent) / pow(2, z)) - 180 AS lon,
       degrees(atan(sinh(pi() * (1 - 2 * ((y + (y0 + y1) / 2.0 / extent) / pow(2, z)))))) AS lat
       FROM tile_feats)
