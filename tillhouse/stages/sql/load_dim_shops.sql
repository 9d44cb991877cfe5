SELECT dim_key AS shopId, areaId, name AS shopName, shopCompany FROM dim_bootstrap WHERE dim_name = 'shops'
