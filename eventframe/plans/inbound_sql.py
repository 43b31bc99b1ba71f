"""Reference SQL for the inbound-record jobs, in DuckDB's dialect."""

_PROFILE = """
CASE WHEN profile IS NULL THEN NULL ELSE struct_pack(
  "ID" := CAST(profile.id AS VARCHAR),
  "NAME" := profile.name,
  address := CASE WHEN profile.address IS NULL THEN NULL
                  ELSE struct_pack("ZIP" := CAST(profile.address.zip AS VARCHAR)) END,
  tags := profile.tags) END
"""

CONFORM_REORDER = """
SELECT rec_id, struct_pack("Name" := "Name", "ID" := "ID") AS member FROM inbound_records
"""

CONFORM_PRUNE_CAST = f"SELECT rec_id, {_PROFILE} AS profile FROM inbound_records"

POSITIONAL_NAMES = """
SELECT rec_id AS record_id, "ID" AS member_id, "Name" AS member_name, profile AS member_profile
FROM inbound_records
"""

INBOUND_CONFORM_APPEND = f"""
SELECT rec_id, struct_pack("Name" := "Name", "ID" := "ID") AS member, {_PROFILE} AS profile,
       CAST(timezone('UTC', current_timestamp) AS DATE) AS loaded_on
FROM inbound_records
"""

MEMBER_MASTER = r"""
WITH records AS (
  SELECT *, coalesce(try_cast(nullif(regexp_extract(ID, '^\s*(?:ID-)?([0-9]+)\s*$', 1), '') AS BIGINT), profile.id) AS member_id
  FROM inbound_records
)
SELECT member_id, arg_max(Name, rec_id) FILTER (WHERE Name IS NOT NULL) AS name,
       arg_max(profile.address, rec_id) FILTER (WHERE profile.address IS NOT NULL) AS address,
       list_sort(list_distinct(coalesce(flatten(list(profile.tags) FILTER (WHERE profile.tags IS NOT NULL)), []))) AS tags,
       count(*) AS records
FROM records WHERE member_id IS NOT NULL GROUP BY member_id
"""
