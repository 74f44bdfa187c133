SELECT * FROM (VALUES ('Current', -2147483648, 0), ('1-30', 1, 30), ('31-60', 31, 60), ('61-90', 61, 90),
                      ('91-120', 91, 120), ('121+', 121, 2147483647)) AS t(bucket, least_days, most_days)
