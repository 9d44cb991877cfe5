SELECT dim_key AS catId, parentId, name AS catName, cat_level FROM dim_bootstrap WHERE dim_name = 'goods_cats'
