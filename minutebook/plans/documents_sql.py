"""DuckDB SQL equivalents of the queries in :mod:`minutebook.plans.documents`."""

from minutebook.plans.shared_sql import BILLABLE, LIST_ITEMS

DRIVE_LOOKUP = """
    SELECT s.id AS site_id, s.name AS site_name, count(d.id) AS match_count,
           CASE match_count WHEN 0 THEN 'missing' WHEN 1 THEN 'found' ELSE 'ambiguous' END
               AS outcome,
           if(match_count = 1, min(d.id), NULL) AS drive_id
    FROM drive_items s LEFT JOIN drive_items d
         ON d.parent_reference.id = s.id AND d.kind = 'drive' AND d.name = 'Documents'
    WHERE s.kind = 'site' GROUP BY 1, 2"""

CLIENT_FOLDER_LOOKUP = """
    WITH candidates AS (
        SELECT f.* FROM drive_items f JOIN drive_items d ON d.id = f.parent_reference.id
        WHERE f.kind = 'folder' AND d.kind = 'drive' AND d.name = 'Documents'),
    chosen AS (
        SELECT client_number, count(id) AS folders, if(folders = 1, min(id), NULL) AS folder_id,
               if(folders = 1, min(name), NULL) AS folder_name
        FROM client_orgs LEFT JOIN candidates ON starts_with(name, client_number) GROUP BY 1)
    SELECT client_number,
           CASE WHEN folders = 0 THEN 'no_folder' WHEN folders > 1 THEN 'ambiguous_folder'
                WHEN count(id) = 0 THEN 'no_minutes' WHEN count(id) > 1 THEN 'ambiguous_minutes'
                ELSE 'found' END AS outcome,
           folder_id, folder_name, if(count(id) = 1, min(id), NULL) AS minutes_folder_id
    FROM chosen LEFT JOIN drive_items
         ON parent_reference.id = folder_id AND kind = 'folder' AND starts_with(name, 'Minutes')
    GROUP BY client_number, folders, folder_id, folder_name"""

DRIVE_PATHS = """
    WITH RECURSIVE tree(id, depth, path, lineage) AS (
        SELECT id, 0, name, [id] FROM drive_items WHERE parent_reference.id IS NULL
        UNION ALL
        SELECT c.id, depth + 1, path || '/' || name, list_append(lineage, c.id)
        FROM tree JOIN drive_items c ON c.parent_reference.id = tree.id),
    below AS (
        SELECT ancestor AS id, count(*) FILTER (kind = 'file') AS file_count,
               coalesce(sum(size) FILTER (kind = 'file'), 0)::BIGINT AS total_size
        FROM (SELECT kind, size, unnest(lineage) AS ancestor FROM tree JOIN drive_items USING (id))
        GROUP BY 1)
    SELECT id, depth IS NOT NULL AS reachable, depth, path, file_count, total_size
    FROM drive_items LEFT JOIN tree USING (id) LEFT JOIN below USING (id)"""


def _timestamped_name_sql(suffix: str) -> str:
    return rf"""if(contains(name, '.'), regexp_replace(name, '(?s)^(.*)\.', '\1{suffix}.'),
        name || '{suffix}')"""


UPLOAD_FILE_NAMES = f"""
    SELECT id, {_timestamped_name_sql("_2024-03-01")} AS dated_name,
           {_timestamped_name_sql("_2024-03-01_06-05-09")} AS timed_name,
           replace(url_encode(dated_name), '%2F', '/') AS encoded_name
    FROM drive_items WHERE kind = 'file'"""

MISSING_EXPORT_FILES = f"""
    SELECT *, client_number || '_' || kind || '_' || period || '.xlsx' AS file_name
    FROM (SELECT *,
                 unnest(['assistant_processes', 'unattended_processes', 'runtime_report']) AS kind
          FROM (SELECT client_number, unnest(['2023-09', '2023-10', '2023-11', '2023-12']) AS period
                FROM {BILLABLE}))
    WHERE file_name NOT IN (
        SELECT f.name FROM drive_items f JOIN drive_items p ON p.id = f.parent_reference.id
        WHERE f.kind = 'file' AND p.kind = 'folder' AND p.name = 'Minutes')"""


def _resolve_path_sql(path_field: str, leaf_kind: str) -> str:
    """Build CTEs that recursively resolve each path by segment and keep the final step's row."""
    return f"""
        WITH RECURSIVE requests AS MATERIALIZED (
            SELECT list_id, item_id, fields['{path_field}'] AS path, string_split(path, '/') AS parts
            FROM {LIST_ITEMS} WHERE path IS NOT NULL),
        walk(parts, step, node, fault) AS (
            SELECT DISTINCT parts, 0, NULL::VARCHAR, if(len(parts) < 3, 'bad_path', NULL)
            FROM requests
            UNION ALL
            SELECT parts, step + 1, min(id),
                   CASE WHEN count(id) = 0 THEN 'no_' || wanted
                        WHEN count(id) > 1 THEN 'ambiguous' END
            FROM (SELECT *, CASE step WHEN 0 THEN 'site' WHEN 1 THEN 'drive'
                         WHEN len(parts) - 1 THEN '{leaf_kind}' ELSE 'folder' END AS wanted
                  FROM walk WHERE fault IS NULL AND step < len(parts))
            LEFT JOIN drive_items ON name = parts[step + 1] AND kind = wanted
                 AND (step = 0 OR parent_reference.id = node)
            GROUP BY parts, step, wanted),
        walked AS (
            SELECT *, coalesce(fault, 'found') AS outcome, if(fault IS NULL, node, NULL) AS found_id
            FROM requests JOIN walk USING (parts) WHERE fault IS NOT NULL OR step = len(parts))"""


FILE_PATH_LOOKUP = f"""
    {_resolve_path_sql("TemplatePath", "file")}
    SELECT list_id, item_id, usable[1] AS site_name, usable[2] AS drive_name,
           if(len(usable) = 3, '', array_to_string(usable[3:-2], '/')) AS folder_path,
           usable[-1] AS file_name, outcome, found_id AS file_id
    FROM (SELECT *, if(len(parts) >= 3, parts, NULL) AS usable FROM walked)"""

TARGET_FOLDER_LOOKUP = f"""
    {_resolve_path_sql("TargetFolder", "folder")}
    SELECT list_id, item_id, path, outcome, found_id AS folder_id FROM walked"""

TEMPLATE_COPY_PLAN = f"""
    SELECT list_id, item_id, len(goal) >= 2 AND goal[1:2] = origin[1:2] AS same_drive,
           if(same_drive, coalesce(array_to_string(goal[3:], '/'), ''), fields['TargetFolder'])
               AS target_folder,
           coalesce(nullif(fields['NewName'], ''), origin[-1]) AS new_name,
           fields['TargetFolder'] || '/' || new_name AS final_path
    FROM (SELECT *, string_split(fields['TemplatePath'], '/') AS origin,
                 string_split(fields['TargetFolder'], '/') AS goal
          FROM {LIST_ITEMS})
    WHERE origin IS NOT NULL AND goal IS NOT NULL"""

_LETTERS = f"""(
    SELECT list_id, item_id, fields['TemplateId'] AS template_id, fields, content,
           list_reduce(map_keys(fields), lambda letter, member:
               replace(letter, '[[' || member || ']]', coalesce(fields[member], 'None')), content)
               AS filled_text
    FROM {LIST_ITEMS} LEFT JOIN drive_items ON id = fields['TemplateId'])"""

TEMPLATE_FILL = f"SELECT list_id, item_id, template_id, filled_text FROM {_LETTERS}"

TEMPLATE_AUDIT = rf"""
    SELECT list_id, item_id, len(unfilled) > 0 AS has_unfilled, unfilled,
           list_sort(list_filter(map_keys(fields), lambda member:
               NOT contains(content, '[[' || member || ']]'))) AS unused
    FROM (SELECT *, list_sort(list_distinct(regexp_extract_all(filled_text, '\[\[(.*?)\]\]', 1)))
                    AS unfilled
          FROM {_LETTERS} WHERE filled_text IS NOT NULL)"""
