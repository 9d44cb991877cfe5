SELECT msg_id, referer, referer_host AS referDomain FROM hits
