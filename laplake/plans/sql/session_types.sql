SELECT unnest(['FP1', 'FP2', 'FP3', 'Q', 'R', 'S', 'SS', 'SQ']) AS session_type,
       unnest(range(8)) AS type_order
