SELECT * FROM {{dim_user_info}}
