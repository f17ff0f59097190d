SELECT 'v_count_query' AS view_name, count(*) AS row_count, count(DISTINCT user_name) AS users,
       min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at
FROM include('views/v_count_query')
UNION ALL
SELECT 'v_dataset_query', count(*), count(DISTINCT user_name), min(logged_at), max(logged_at)
FROM include('views/v_dataset_query')
UNION ALL
SELECT 'v_demographics_query', count(*), count(DISTINCT user_name), min(logged_at), max(logged_at)
FROM include('views/v_demographics_query')
UNION ALL
SELECT 'v_count_query_detail', count(*), count(DISTINCT user_name), min(logged_at), max(logged_at)
FROM include('views/v_count_query_detail')
UNION ALL
SELECT 'v_concept_children', count(*), count(DISTINCT user_name), min(logged_at), max(logged_at)
FROM include('views/v_concept_children')
UNION ALL
SELECT 'v_concept_search', count(*), count(DISTINCT user_name), min(logged_at), max(logged_at)
FROM include('views/v_concept_search')
UNION ALL
SELECT 'v_login', count(*), count(DISTINCT user_name), min(logged_at), max(logged_at)
FROM include('views/v_login')
UNION ALL
SELECT 'v_unauthorized_login', count(*), count(DISTINCT user_name), min(logged_at), max(logged_at)
FROM include('views/v_unauthorized_login')
UNION ALL
SELECT 'v_query_save', count(*), count(DISTINCT user_name), min(logged_at), max(logged_at)
FROM include('views/v_query_save')
UNION ALL
SELECT 'v_query_delete', count(*), count(DISTINCT user_name), min(logged_at), max(logged_at)
FROM include('views/v_query_delete')
UNION ALL
SELECT 'v_export_redcap', count(*), count(DISTINCT user_name), min(logged_at), max(logged_at)
FROM include('views/v_export_redcap')
