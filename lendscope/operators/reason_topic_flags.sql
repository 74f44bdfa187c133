-- uses: clean_surveys
SELECT submission_id, nps_category, nps_score,
    len(list_intersect(words, ['battery', 'charge', 'charging', 'charger', 'drains', 'power'])) > 0 AS battery,
    len(list_intersect(words, ['lock', 'locked', 'locking', 'locks', 'unlock', 'blocked'])) > 0 AS locking,
    len(list_intersect(words, ['pay', 'paying', 'payment', 'payments', 'price', 'fees', 'fee', 'charges', 'expensive', 'weekly', 'wallet', 'instalment', 'installment', 'deposit'])) > 0 AS payments,
    len(list_intersect(words, ['agent', 'support', 'care', 'staff', 'shop', 'customer', 'service', 'called', 'answer', 'delivery'])) > 0 AS service,
    len(list_intersect(words, ['screen', 'camera', 'storage', 'cracked', 'freezes', 'device', 'phone'])) > 0 AS device,
    len(list_intersect(words, ['app', 'reminds', 'reminder', 'notification'])) > 0 AS app
FROM (SELECT submission_id, nps_category, nps_score,
             regexp_split_to_array(lower(main_reason), '[^\p{L}\p{Nd}]+') AS words
      FROM clean_surveys WHERE main_reason IS NOT NULL) w
