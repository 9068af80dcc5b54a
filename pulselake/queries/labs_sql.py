"""DuckDB SQL equivalents of the queries in `labs`."""

from pulselake.queries.marts_sql import LAB_RESULT_COLUMNS
from pulselake.queries.shared_sql import CURRENT_OBSERVATIONS, CURRENT_PATIENTS

OBSERVATION_COLUMNS = """id, patient_id, code, code_system, code_display, effective_datetime, value_num, value_text,
    unit, reference_low, reference_high, abnormal_flag"""
_RESULT_VALUE_COLUMNS = (
    "value_num, value_text, unit, abnormal_flag, reference_low, reference_high"
)

LOAD_PATIENTS = (
    f"SELECT id, payload AS raw, received_at AS updated_at FROM {CURRENT_PATIENTS}"
)
LOAD_OBSERVATIONS = f"SELECT {OBSERVATION_COLUMNS}, received_at AS updated_at FROM {CURRENT_OBSERVATIONS}"

REPORT_FILES = """(
    SELECT *, file_path AS filename, sha256(content) AS sha256, string_split(try(decode(content)), chr(12)) AS pages
    FROM lab_files
    WHERE octet_length(content) > 0 AND ends_with(file_path, '.pdf') AND NOT contains(file_path, '/')
        AND file_path[1] NOT IN ('.', '_'))"""
DOCUMENTS = f"""(
    SELECT *, count(*) OVER (PARTITION BY sha256) AS copies FROM {REPORT_FILES}
    QUALIFY row_number() OVER (PARTITION BY sha256 ORDER BY batch_no, file_id) = 1)"""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
_NUMBER_PATTERN = r"([0-9]+(?:\.[0-9]+)?)"


def _unnest_pages(files_sql: str) -> str:
    return f"""(
        SELECT file_id, sha256, batch_no, filename, patient_id,
            unnest(pages) AS text, generate_subscripts(pages, 1)::INT AS page_no
        FROM {files_sql})"""


def result_lines(files_sql: str) -> str:
    """Return a subquery that extracts result lines from report files, with their cells and parsed values."""
    return rf"""(
    WITH split AS (
        SELECT * EXCLUDE (text), regexp_split_to_array(text, '\r\n|[\n\r\v\x1c-\x1e\x{{85}}\p{{Zl}}\p{{Zp}}]') AS lines
        FROM {_unnest_pages(files_sql)}),
    numbered AS (
        SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no FROM split),
    cut AS (
        SELECT *, regexp_replace(line, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g') AS stripped,
            regexp_split_to_array(stripped, '{_WHITESPACE_PATTERN}{{2,}}') AS cells
        FROM numbered)
    SELECT *, len(cells)::INT AS cell_count, cells[1] AS test_name, cells[2] AS value_cell, cells[-1] AS range_cell,
        regexp_extract(value_cell, '^[<>]?{_NUMBER_PATTERN}(?:{_WHITESPACE_PATTERN}*([A-Za-z/%\x{{b5}}]+))?(?:{_WHITESPACE_PATTERN}*([HL*!]))?',
            ['number', 'unit', 'flag']) AS reading,
        regexp_extract(range_cell, '^{_NUMBER_PATTERN}{_WHITESPACE_PATTERN}*-{_WHITESPACE_PATTERN}*{_NUMBER_PATTERN}', ['low', 'high']) AS bounds,
        try_cast(reading['number'] AS DOUBLE) AS value_num, if(value_num IS NULL, value_cell, NULL) AS value_text,
        nullif(reading['unit'], '') AS unit, nullif(reading['flag'], '') AS abnormal_flag,
        try_cast(bounds['low'] AS DOUBLE) AS reference_low, try_cast(bounds['high'] AS DOUBLE) AS reference_high
    FROM cut WHERE len(cells) >= 3)"""


PARSED_OBSERVATIONS = f"""(
    SELECT DISTINCT 'pdf:' || filename || ':' || md5(sha256 || line) AS id,
        coalesce(nullif(patient_id, ''), 'self') AS patient_id, test_name, NULL::VARCHAR AS code,
        NULL::VARCHAR AS code_display, NULL::TIMESTAMPTZ AS effective_datetime, {_RESULT_VALUE_COLUMNS}, line, sha256, batch_no
    FROM {result_lines(DOCUMENTS)})"""

CONTENT_DEDUP = f"""
SELECT sha256, filename, patient_id, uploaded_at, coalesce(metadata, '{{}}') AS metadata,
    octet_length(content) AS size_bytes, copies
FROM {DOCUMENTS}"""

PENDING_DOCUMENTS_TOPK = f"""
SELECT row_number() OVER (ORDER BY uploaded_at, sha256)::INT AS queue_position,
    sha256, filename, patient_id, uploaded_at
FROM {DOCUMENTS} WHERE pages IS NULL OR batch_no > (SELECT min(batch_no) FROM lab_files)
QUALIFY queue_position <= 50"""

DOCUMENT_PAGE_TEXT = f"""
SELECT sha256, page_no, text, false AS failed, NULL::VARCHAR AS error FROM {_unnest_pages(DOCUMENTS)}
UNION ALL SELECT sha256, 0, NULL, true, 'content is not valid UTF-8' FROM {DOCUMENTS} WHERE pages IS NULL"""

REPORT_RESULT_LINES = f"""
SELECT file_id, page_no, line_no, line, cell_count, test_name, value_cell, range_cell
FROM {result_lines(REPORT_FILES)}"""

LAB_PARSE_DRY_RUN = f"SELECT file_id, page_no, line_no, test_name, {_RESULT_VALUE_COLUMNS} FROM {result_lines(REPORT_FILES)}"

LAB_DOCUMENT_INGEST = f"""
SELECT id, patient_id, test_name, code, effective_datetime, {_RESULT_VALUE_COLUMNS} FROM {PARSED_OBSERVATIONS}"""

REPORT_OBSERVATIONS = f"""
SELECT id, 'Patient/' || patient_id AS subject_reference, line AS raw_pdf_line,
    json_object(
        'resourceType', 'Observation',
        'id', id,
        'subject', json_object('reference', subject_reference),
        'code', json_object('text', test_name, 'coding', json_array()),
        'effectiveDateTime', NULL,
        'valueQuantity', CASE WHEN value_num IS NOT NULL THEN json_object('value', value_num, 'unit', unit) END,
        'valueString', value_text,
        'referenceRange', json_array(json_object(
            'low', CASE WHEN reference_low IS NOT NULL THEN json_object('value', reference_low) END,
            'high', CASE WHEN reference_high IS NOT NULL THEN json_object('value', reference_high) END)),
        'interpretation', CASE WHEN abnormal_flag IS NOT NULL
            THEN json_object('coding', json_array(json_object('code', abnormal_flag))) END,
        'raw_pdf_line', line)::VARCHAR AS payload
FROM {PARSED_OBSERVATIONS}"""

DOCUMENTS_WITH_COUNTS = f"""(
    SELECT d.*, coalesce(lines, 0) AS result_lines, coalesce(distinct_lines, 0) AS observations
    FROM {DOCUMENTS} d LEFT JOIN (
        SELECT sha256, count(*) AS lines, count(DISTINCT line) AS distinct_lines
        FROM {result_lines(DOCUMENTS)} GROUP BY sha256) USING (sha256))"""

DOCUMENT_PARSE_SUMMARY = f"""
SELECT sha256, filename, CASE WHEN pages IS NOT NULL THEN run_time END AS parsed_at,
    if(pages IS NULL, runs_left, 1)::INT AS attempts, result_lines, observations,
    CASE WHEN pages IS NULL THEN 'content is not valid UTF-8' END AS error
FROM {DOCUMENTS_WITH_COUNTS} JOIN (
    SELECT batch_no, max(uploaded_at) AS run_time, row_number() OVER (ORDER BY batch_no DESC) AS runs_left
    FROM lab_files GROUP BY batch_no) USING (batch_no)"""

DATED_REPORT_RESULTS = rf"""
WITH stamps AS (
    SELECT sha256, regexp_extract(pages[1], 'Collected: (\d{{4}}-\d\d-\d\d)( \d\d:\d\d)?', ['day', 'time']) AS stamp,
        coalesce(nullif(stamp['time'], ''), ' 00:00') AS clock
    FROM {DOCUMENTS}),
dated AS (
    SELECT * REPLACE (
        test_name AS code,
        CASE WHEN clock < ' 24' THEN try_cast(stamp['day'] || clock || ':00+00' AS TIMESTAMPTZ) END
            AS effective_datetime)
    FROM {PARSED_OBSERVATIONS} JOIN stamps USING (sha256))
SELECT * EXCLUDE (test_name) FROM (SELECT id, {LAB_RESULT_COLUMNS} FROM dated)"""
