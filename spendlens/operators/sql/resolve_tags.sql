SELECT identity_line_item_id, COALESCE(NULLIF(trim(resource_tags['user_owner']), ''), NULLIF(trim(resource_tags['user_name']), ''),
    NULLIF(trim(resource_tags['user:Owner']), ''), NULLIF(trim(resource_tags['user:owner']), '')) AS owner, NULLIF(trim(resource_tags['user:Project']), '') AS project,
       COALESCE(NULLIF(trim(resource_tags['user_project']), ''), NULLIF(trim(resource_tags['user:Project']), ''),
                'Untagged') AS chat_project,
       COALESCE(cost_category['a_w_s_organization'], 'Uncategorized') AS ou, COALESCE(cost_category['product_category'], 'Uncategorized') AS category
FROM billing
