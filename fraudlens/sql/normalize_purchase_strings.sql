SELECT purchase_id,
       lower(regexp_replace(source, '^@WS+|@WS+$', '', 'g')) AS source,
       lower(regexp_replace(browser, '^@WS+|@WS+$', '', 'g')) AS browser,
       lower(regexp_replace(sex, '^@WS+|@WS+$', '', 'g')) AS sex,
       lower(device_id) AS device_id
FROM purchases
