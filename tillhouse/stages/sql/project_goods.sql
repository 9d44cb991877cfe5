SELECT seq, event_type, row_key AS goodsId, cols['goodsSn'] AS goodsSn, cols['productNo'] AS productNo,
       cols['goodsName'] AS goodsName, cols['goodsImg'] AS goodsImg, cols['shopId'] AS shopId,
       cols['goodsType'] AS goodsType, cols['marketPrice'] AS marketPrice, cols['shopPrice'] AS shopPrice,
       cols['warnStock'] AS warnStock, cols['goodsStock'] AS goodsStock, cols['goodsUnit'] AS goodsUnit,
       cols['goodsTips'] AS goodsTips, cols['isSale'] AS isSale, cols['isBest'] AS isBest, cols['isHot'] AS isHot,
       cols['isNew'] AS isNew, cols['isRecom'] AS isRecom, cols['goodsCatIdPath'] AS goodsCatIdPath,
       cols['brandId'] AS brandId, cols['goodsDesc'] AS goodsDesc, cols['goodsStatus'] AS goodsStatus,
       cols['saleNum'] AS saleNum, cols['saleTime'] AS saleTime, cols['visitNum'] AS visitNum,
       cols['appraiseNum'] AS appraiseNum, cols['isSpec'] AS isSpec, cols['gallery'] AS gallery,
       cols['goodsSeoKeywords'] AS goodsSeoKeywords, cols['illegalRemarks'] AS illegalRemarks,
       cols['dataFlag'] AS dataFlag, cols['createTime'] AS createTime, cols['isFreeShipping'] AS isFreeShipping,
       cols['goodsSerachKeywords'] AS goodsSerachKeywords, cols['modifyTime'] AS modifyTime,
       cols['goodsCatId'] AS goodsCatId, cols['shopCatId1'] AS shopCatId1, cols['shopCatId2'] AS shopCatId2
FROM log_records
WHERE src_table = 'goods' AND row_key IS NOT NULL
