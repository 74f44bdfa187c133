-- uses: clean_surveys
SELECT array_to_string(items, ' & ') AS combination, CAST(len(items) AS INTEGER) AS answers, responses,
       CAST((20000 * responses + total) // (2 * total) AS DOUBLE) / 100 AS share_pct,
       responses / total / list_aggregate(list_transform(items, lambda item: singles[item] / total), 'product') AS lift
FROM (SELECT items, count(*) AS responses, any_value(total) AS total
      FROM (SELECT list_sort(list_filter(answers, lambda item, i: (part >> (i - 1)) % 2 = 1)) AS items, total
            FROM (SELECT answers, total, unnest(range(1, 1 << len(answers))) AS part
                  FROM (SELECT list(answer) AS answers, any_value(total) AS total
                        FROM (UNPIVOT (SELECT submission_id, count(*) OVER () AS total, * EXCLUDE (submission_id) FROM (
                                SELECT submission_id, 'nps_category=' || nps_category AS a,
                                       'is_happy_with_device=' || is_happy_with_device AS b,
                                       'is_happy_with_service=' || is_happy_with_service AS c,
                                       'experienced_payment_delay=' || experienced_payment_delay AS d,
                                       'had_support_difficulty=' || had_support_difficulty AS e,
                                       'has_battery_issue=' || has_battery_issue AS f, 'uses_app=' || uses_app AS g,
                                       'preferred_contact_channel=' || preferred_contact_channel AS h
                                FROM clean_surveys)) ON a, b, c, d, e, f, g, h INTO NAME question VALUE answer)
                        GROUP BY submission_id)))
      GROUP BY items HAVING 100 * count(*) >= 5 * any_value(total)) found,
     (SELECT map(list(answer), list(n)) AS singles
      FROM (SELECT answer, count(*) AS n
            FROM (SELECT unnest(['nps_category=' || nps_category, 'is_happy_with_device=' || is_happy_with_device,
                                 'is_happy_with_service=' || is_happy_with_service,
                                 'experienced_payment_delay=' || experienced_payment_delay,
                                 'had_support_difficulty=' || had_support_difficulty,
                                 'has_battery_issue=' || has_battery_issue, 'uses_app=' || uses_app,
                                 'preferred_contact_channel=' || preferred_contact_channel]) AS answer
                  FROM clean_surveys)
            WHERE answer IS NOT NULL GROUP BY answer)) s
WHERE len(items) > 1
