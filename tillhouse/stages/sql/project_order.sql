SELECT seq, cols['orderId']::BIGINT AS orderId, cols['orderNo'] AS orderNo, cols['userId']::BIGINT AS userId,
       cols['orderStatus']::INTEGER AS orderStatus, cols['goodsMoney']::DOUBLE AS goodsMoney,
       cols['deliverType']::INTEGER AS deliverType, cols['deliverMoney']::DOUBLE AS deliverMoney,
       cols['totalMoney']::DOUBLE AS totalMoney, cols['realTotalMoney']::DOUBLE AS realTotalMoney,
       cols['payType']::INTEGER AS payType, cols['isPay']::INTEGER AS isPay, cols['areaId']::INTEGER AS areaId,
       cols['areaIdPath'] AS areaIdPath, cols['userName'] AS userName, cols['userAddress'] AS userAddress,
       cols['userPhone'] AS userPhone, cols['orderScore']::INTEGER AS orderScore,
       cols['isInvoice']::INTEGER AS isInvoice, cols['invoiceClient'] AS invoiceClient,
       cols['orderRemarks'] AS orderRemarks, cols['orderSrc']::INTEGER AS orderSrc,
       cols['needPay']::DOUBLE AS needPay, cols['payRand']::INTEGER AS payRand,
       cols['orderType']::INTEGER AS orderType, cols['isRefund']::INTEGER AS isRefund,
       cols['isAppraise']::INTEGER AS isAppraise, cols['cancelReason']::INTEGER AS cancelReason,
       cols['rejectReason']::INTEGER AS rejectReason, cols['rejectOtherReason'] AS rejectOtherReason,
       cols['isClosed']::INTEGER AS isClosed, cols['goodsSearchKeys'] AS goodsSearchKeys,
       cols['orderunique'] AS orderunique, cols['receiveTime'] AS receiveTime, cols['deliveryTime'] AS deliveryTime,
       cols['tradeNo'] AS tradeNo, cols['dataFlag']::INTEGER AS dataFlag, cols['createTime'] AS createTime,
       cols['settlementId']::INTEGER AS settlementId, cols['commissionFee']::DOUBLE AS commissionFee,
       cols['scoreMoney']::DOUBLE AS scoreMoney, cols['useScore']::INTEGER AS useScore,
       cols['orderCode'] AS orderCode, cols['extraJson'] AS extraJson,
       cols['orderCodeTargetId']::INTEGER AS orderCodeTargetId, cols['noticeDeliver']::INTEGER AS noticeDeliver,
       cols['invoiceJson'] AS invoiceJson, cols['lockCashMoney']::DOUBLE AS lockCashMoney,
       cols['payTime'] AS payTime, cols['isBatch']::INTEGER AS isBatch, cols['totalPayFee']::INTEGER AS totalPayFee,
       cols['isFromCart'] AS isFromCart
FROM log_records
WHERE src_table = 'orders' AND event_type IN ('insert', 'update') AND sound
