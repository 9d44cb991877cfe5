-- The key and the numeric fields of each source table.
SELECT * FROM (VALUES
    ('orders', 'orderId', ['userId'],
     ['orderStatus', 'deliverType', 'payType', 'isPay', 'areaId', 'orderScore', 'isInvoice', 'orderSrc',
      'payRand', 'orderType', 'isRefund', 'isAppraise', 'cancelReason', 'rejectReason', 'isClosed', 'dataFlag',
      'settlementId', 'useScore', 'orderCodeTargetId', 'noticeDeliver', 'isBatch', 'totalPayFee'],
     ['goodsMoney', 'deliverMoney', 'totalMoney', 'realTotalMoney', 'needPay', 'commissionFee', 'scoreMoney',
      'lockCashMoney']),
    ('order_goods', 'ogId', ['orderId', 'goodsId', 'goodsNum'], [], ['goodsPrice']),
    ('goods', 'goodsId', ['shopId', 'goodsCatId'], [], ['shopPrice']),
    ('shops', 'shopId', ['areaId'], [], []),
    ('org', 'orgId', ['parentId'], ['orgLevel'], []),
    ('goods_cats', 'catId', [], [], []),
    ('shop_cats', 'catId', [], [], [])
) AS fields (src_table, key_field, bigints, ints, decimals)
