"""Parse results from the page text of lab reports. All transformations run in the JVM without a shuffle.

A result line has three or more cells separated by runs of whitespace: the test name first, the
value second and the reference range last. The rule is deliberately permissive, so column headers are
parsed as text results. Each observation's payload retains the source line for auditing.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.functions.payloads import serialize_payload
from pulselake.functions.text import null_if_empty
from pulselake.sources.fhir import PATIENT_PREFIX

DEFAULT_PATIENT = "self"

# Regex patterns for report lines and their cells. A cell is a sequence of words separated by single spaces.
_SPACE = r"\p{IsWhite_Space}"
_WORD = r"\P{IsWhite_Space}++"
_LINE_BREAK_PATTERN = r"\R|[\x1C-\x1E]"
_CELL_PATTERN = f"{_WORD}(?:{_SPACE}{_WORD})*+"
_RESULT_LINE_PATTERN = (
    f"^{_SPACE}*+{_CELL_PATTERN}{_SPACE}++{_CELL_PATTERN}{_SPACE}++{_WORD}"
)
_NUMBER_PATTERN = r"([0-9]+(?:\.[0-9]+)?)"
_VALUE_PATTERN = f"^[<>]?{_NUMBER_PATTERN}{_SPACE}*([A-Za-z/%µ]*){_SPACE}*([HL*!]?)"
_RANGE_PATTERN = f"^{_NUMBER_PATTERN}{_SPACE}*-{_SPACE}*{_NUMBER_PATTERN}"
_COLLECTED_AT_PATTERN = "Collected: ([0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2})?)"


def _with_cells(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumn(
        "_cells", F.regexp_extract_all("line", F.lit(_CELL_PATTERN), 0)
    ).selectExpr(
        "* EXCEPT (_cells)",
        "size(_cells) AS cell_count",
        "get(_cells, 0) AS test_name",
        "get(_cells, 1) AS value_cell",
        "try_element_at(_cells, -1) AS range_cell",
    )


def result_lines(pages_df: DataFrame) -> DataFrame:
    """Explode page `text` into one row per result line, with `line_no`, the untrimmed `line` and its cells."""
    lines_df = pages_df.select(
        "*", F.posexplode(F.split("text", _LINE_BREAK_PATTERN)).alias("line_no", "line")
    )
    numbered_df = lines_df.withColumn("line_no", F.col("line_no") + 1).drop("text")
    return _with_cells(numbered_df.filter(F.col("line").rlike(_RESULT_LINE_PATTERN)))


def with_values(lines_df: DataFrame) -> DataFrame:
    """Parse `value_cell` into `value_num`, `unit` and `abnormal_flag`, falling back to `value_text`.

    Only a prefix of the cell is matched, and the unit match is greedy: '1,200' is 1, and '130 H' has the unit H.
    """
    number, unit, flag = (
        null_if_empty(F.regexp_extract("value_cell", _VALUE_PATTERN, group))
        for group in (1, 2, 3)
    )
    value_text = F.expr("if(value_num IS NULL, value_cell, NULL)")
    parsed_df = lines_df.withColumn("value_num", number.cast("double"))
    return parsed_df.withColumns(
        {"value_text": value_text, "unit": unit, "abnormal_flag": flag}
    )


def with_ranges(lines_df: DataFrame) -> DataFrame:
    """Parse a `range_cell` like '65 - 99' into `reference_low` and `reference_high`. Other formats yield nulls."""
    low, high = (
        null_if_empty(F.regexp_extract("range_cell", _RANGE_PATTERN, group))
        for group in (1, 2)
    )
    return lines_df.withColumns(
        {"reference_low": low.cast("double"), "reference_high": high.cast("double")}
    )


def extract_result_lines(decoded_df: DataFrame) -> DataFrame:
    """Replace each document's `pages` with its result `lines` and the `collected_at` from its first page."""
    all_lines = F.flatten(
        F.transform("pages", lambda page: F.split(page, _LINE_BREAK_PATTERN))
    )
    timestamp_str = F.regexp_extract(F.get("pages", 0), _COLLECTED_AT_PATTERN, 1)
    collected_at = F.concat(
        F.rpad(null_if_empty(timestamp_str), len("YYYY-MM-DD HH:MM"), " 00:00"),
        F.lit(":00Z"),
    )
    extracted_cols = {
        "lines": F.filter(all_lines, lambda line: line.rlike(_RESULT_LINE_PATTERN)),
        "collected_at": collected_at.try_cast("timestamp"),
    }
    return decoded_df.withColumns(extracted_cols).drop("pages")


def observations(reports_df: DataFrame, dated: bool = False) -> DataFrame:
    """Build one FHIR-like Observation per document and distinct result line, as `record` and as JSON in `raw`.

    Ids are derived from the document hash and the line, so they are stable across reruns.

    By default an observation has no timestamp or code, so all of a patient's results share one key
    in the lab mart. With `dated`, it uses the report's collection time, and the test name as its code.
    """
    lines_df = reports_df.select(
        "*", F.explode(F.array_distinct("lines")).alias("line")
    ).drop("lines", "pdf_data")
    results_df = with_ranges(with_values(_with_cells(lines_df)))
    coding = (
        "array(struct(string(NULL) AS system, test_name AS code, test_name AS display))"
    )
    record = F.expr(f"""struct(
            'Observation' AS resourceType,
            concat('pdf:', filename, ':', md5(concat(sha256, line))) AS id,
            struct(concat('{PATIENT_PREFIX}', coalesce(nullif(patient_id, ''), '{DEFAULT_PATIENT}')) AS reference)
                AS subject,
            struct(test_name AS text, if({dated}, {coding}, array()) AS coding) AS code,
            if({dated}, collected_at, NULL) AS effectiveDateTime,
            if(value_num IS NULL, NULL, struct(value_num AS value, unit)) AS valueQuantity,
            value_text AS valueString,
            array(struct(
                if(reference_low IS NULL, NULL, struct(reference_low AS value)) AS low,
                if(reference_high IS NULL, NULL, struct(reference_high AS value)) AS high)) AS referenceRange,
            if(abnormal_flag IS NULL, NULL, struct(array(struct(abnormal_flag AS code)) AS coding))
                AS interpretation,
            line AS raw_pdf_line)""")
    # The payload omits fields that reports never have; the typed record needs them all, so pad it with nulls.
    padded = (
        F.col("record")
        .withField("issued", F.expr("timestamp(NULL)"))
        .withField("valueCodeableConcept", F.expr("cast(NULL AS STRUCT<text: STRING>)"))
    )
    return results_df.withColumn("record", record).withColumns(
        {"raw": serialize_payload("record"), "record": padded}
    )
