"""DuckDB reference query for :mod:`daytide.operators.history`."""

from daytide.sources.catalog_sql import zone_files

ASSET_HISTORY = f"""
WITH kept AS (
    SELECT r.* FROM {zone_files("assets")} f JOIN asset_rows r USING (file_id)
    WHERE path IN (SELECT path
    FROM sink_commits) AND asset_id IS NOT NULL AND changed_at IS NOT NULL AND lower(op) IN ('put', 'delete')
    QUALIFY row_number() OVER (PARTITION BY asset_id, changed_at ORDER BY version DESC NULLS LAST, file_id DESC,
        row_no DESC) = 1
)
SELECT asset_id, changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY asset_id ORDER BY changed_at) AS valid_to,
    version, owner, tier
FROM kept QUALIFY lower(op) = 'put'"""
