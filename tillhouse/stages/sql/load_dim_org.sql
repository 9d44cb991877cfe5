SELECT dim_key AS orgId, parentId::BIGINT AS parentId, name AS orgName, orgLevel FROM dim_bootstrap WHERE dim_name = 'org'
