SELECT seq, event_type, committed, row_key AS orderId, try_cast(cols['userId'] AS BIGINT) AS userId,
       try_cast(cols['orderStatus'] AS INTEGER) AS orderStatus, try_cast(cols['orderSrc'] AS INTEGER) AS orderSrc,
       try_cast(cols['payType'] AS INTEGER) AS payType, try_cast(cols['isPay'] AS INTEGER) AS isPay,
       try_cast(cols['isRefund'] AS INTEGER) AS isRefund, try_cast(cols['dataFlag'] AS INTEGER) AS dataFlag,
       try_cast(cols['settlementId'] AS INTEGER) AS settlementId,
       try_cast(cols['goodsMoney'] AS DECIMAL(18, 9)) AS goodsMoney,
       try_cast(cols['realTotalMoney'] AS DECIMAL(18, 9)) AS realTotalMoney,
       try_cast(cols['commissionFee'] AS DECIMAL(18, 9)) AS commissionFee,
       try_strptime(regexp_extract(cols['createTime'], '^\d{4}(-\d\d){2} \d\d(:\d\d){2}$'), '%Y-%m-%d %H:%M:%S')
           AS created,
       try_strptime(regexp_extract(cols['receiveTime'], '^\d{4}(-\d\d){2} \d\d(:\d\d){2}$'), '%Y-%m-%d %H:%M:%S')
           AS received
FROM log_changes
WHERE src_table = 'orders'
