"""Export the raw lines of a result log as a single JSON array for dashboards to poll."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetide.functions import floor_div
from ridetide.operators.ordering import number_rows
from ridetide.sources.files import Folder
from ridetide.sources.result_log import ResultLog

RECORDS_PER_CHUNK = 100_000


def write_feed(
    log: ResultLog, path: str, piece_records: int = RECORDS_PER_CHUNK
) -> DataFrame:
    """Write the feed to a new folder and return each record's ``record_no``, ``batch_id`` and ``line``.

    Records are sorted by batch, window and zone, with null zones last. Concatenating the ``piece=*/part-*`` files
    in name order yields the exact JSON array, so it never has to fit on one machine. ``piece=end`` is written last
    and marks the feed as complete. A missing or empty log produces ``[]``.
    """
    lines = log.read_lines().select("batch_id", "window_start", "zone_id", "line")
    numbered_lines = number_rows(
        lines,
        ["batch_id", "window_start", F.asc_nulls_last("zone_id"), "line"],
        "record_no",
    )
    record_no = F.col("record_no")
    text = (
        F.when(record_no == 1, F.concat(F.lit("["), "line"))
        .otherwise(F.col("line"))
        .alias("text")
    )
    record_count, last_text = numbered_lines.agg(
        F.count("*"), F.max_by(text, record_no)
    ).first()

    # The writer appends a separator to every record, so the last one goes in the final chunk to avoid a trailing comma.
    chunk_id = F.format_string("%012d", floor_div(record_no - 1, piece_records)).alias(
        "piece"
    )
    chunks = (
        numbered_lines.filter(record_no < record_count)
        .select(chunk_id, record_no, text)
        .repartition("piece")
    )
    sorted_chunks = chunks.sortWithinPartitions("piece", record_no).select(
        "piece", "text"
    )
    sorted_chunks.write.partitionBy("piece").text(path, lineSep=",")
    Folder(lines.sparkSession, path).write_text(
        "piece=end/part-00000.txt", f"{last_text or '['}]"
    )
    return numbered_lines.select(record_no, "batch_id", "line")
