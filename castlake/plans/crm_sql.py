"""Reference SQL (DuckDB) for the CRM synchronisation jobs."""

CRM_CUSTOMER_SYNC = (
    "WITH tgt AS (SELECT * FROM crm_customers WHERE customer_id IS NOT NULL) "
    "SELECT 'insert' AS action, CAST(NULL AS VARCHAR) AS crm_id, s.customer_id, trim(s.customer_name) AS customer_name, "
    "s.last_updated FROM customers s WHERE s.customer_id NOT IN (SELECT customer_id FROM tgt) "
    "UNION ALL SELECT 'update', t.crm_id, s.customer_id, trim(s.customer_name), s.last_updated FROM customers s "
    "JOIN tgt t USING (customer_id) WHERE s.last_updated > coalesce(t.last_updated, TIMESTAMPTZ '1990-01-01 00:00:00+00') "
    "UNION ALL SELECT 'delete', crm_id, NULL, NULL, NULL FROM crm_customers WHERE customer_id IS NULL")

CRM_MISSING_ACCOUNTS = (
    "SELECT DISTINCT trim(crm_account_id) AS crm_account_id FROM advertiser_rules WHERE crm_account_id IS NOT NULL "
    "AND trim(crm_account_id) <> '' AND trim(crm_account_id) NOT IN (SELECT trim(crm_account_id) FROM crm_customers "
    "WHERE crm_account_id IS NOT NULL)")

UNIQUE_PARENT_LOOKUP = (
    "WITH u AS (SELECT lower(trim(customer_name)) AS m, min(customer_id) AS pk FROM customers "
    "WHERE customer_name IS NOT NULL GROUP BY 1 HAVING count(*) = 1) "
    "SELECT c.crm_id, coalesce(c.customer_id, u.pk) AS customer_id, (c.customer_id IS NULL AND u.pk IS NOT NULL) AS filled "
    "FROM crm_customers c LEFT JOIN u ON u.m = lower(trim(c.customer_name))")


def crm_column_backfill_sql(mode: str = "blank") -> str:
    take = ("s.customer_name IS NOT NULL AND (c.customer_name IS NULL OR trim(c.customer_name) = '')"
            if mode == "blank" else "s.customer_name IS NOT NULL")
    return (f"SELECT crm_id, customer_id, v AS customer_name, v IS DISTINCT FROM orig AS changed FROM "
            f"(SELECT c.crm_id, c.customer_id, c.customer_name AS orig, CASE WHEN {take} THEN s.customer_name "
            "ELSE c.customer_name END AS v FROM crm_customers c LEFT JOIN customers s USING (customer_id))")


CRM_COLUMN_BACKFILL = crm_column_backfill_sql("blank")
