SELECT dim_key AS catId, parentId, name AS catName, catSort FROM dim_bootstrap WHERE dim_name = 'shop_cats'
