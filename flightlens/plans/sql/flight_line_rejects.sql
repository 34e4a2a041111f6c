SELECT msg_id, value, reason FROM outcomes WHERE reason IS NOT NULL
