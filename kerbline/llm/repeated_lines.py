"""Deduplicate runs of lines across a corpus, using only built-in Spark functions.

The rule follows Raffel et al., "Exploring the Limits of Transfer Learning with a Unified Text-to-Text Transformer"
(2020). Windows are compared by hash, and each text is shuffled only once, to join it with the spans to remove.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.batches import fingerprint, materialise
from kerbline.operators.grouping import join_per_group

_WHITESPACE_CHARS = " \t\x0b\x0c\r"
_DOCUMENT_KEYS = ("doc_id", "fingerprint")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it inside a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _hash_line_windows(text: Column, size: int) -> Column:
    """Return the ``first`` and ``last`` line number and 128-bit ``hash`` of each window of ``size`` non-blank lines."""
    trimmed = F.transform(
        F.split(text, "\n"),
        lambda line, i: F.struct(
            i.alias("at"), F.btrim(line, F.lit(_WHITESPACE_CHARS)).alias("line")
        ),
    )

    def build_window(lines: Column, start: Column) -> Column:
        window = [lines[start + offset] for offset in range(size)]
        joined = F.concat_ws("\n", *(line["line"] for line in window))
        return F.struct(
            window[0]["at"].alias("first"),
            window[-1]["at"].alias("last"),
            F.unhex(F.md5(joined)).alias("hash"),
        )

    def build_windows(lines: Column) -> Column:
        start_lines = F.slice(lines, 1, F.greatest(F.size(lines) - size + 1, F.lit(0)))
        return F.transform(start_lines, lambda _, start: build_window(lines, start))

    return _let(F.filter(trimmed, lambda entry: entry["line"] != ""), build_windows)


def _merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. The input must be sorted by both ``first`` and ``last``."""
    start_spans = F.filter(
        spans,
        lambda span, i: (i == 0) | (F.get(spans, i - 1)["last"] + 1 < span["first"]),
    )
    end_spans = F.filter(
        spans,
        lambda span, i: (i == F.size(spans) - 1)
        | (span["last"] + 1 < F.get(spans, i + 1)["first"]),
    )
    return F.zip_with(
        start_spans,
        end_spans,
        lambda a, b: F.struct(a["first"].alias("first"), b["last"].alias("last")),
    )


def _find_repeated_spans(documents: DataFrame, window_lines: int) -> DataFrame:
    """Return each document's merged ``spans`` of duplicate windows, excluding every window's first occurrence."""
    exploded = documents.select("doc_id", fingerprint(), "text").select(
        *_DOCUMENT_KEYS, F.inline(_hash_line_windows(F.col("text"), window_lines))
    )
    windows = materialise(exploded, "line-windows")
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("lacks_id"), *_DOCUMENT_KEYS, "first"
    )
    repeated = (
        windows.groupBy("hash")
        .agg(F.min(sort_key).alias("earliest"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    duplicates = join_per_group(windows, repeated, ["hash"]).filter(
        sort_key != F.col("earliest")
    )
    doc_spans = duplicates.groupBy(*_DOCUMENT_KEYS).agg(
        F.sort_array(F.collect_set(F.struct("first", "last"))).alias("spans")
    )
    return materialise(
        doc_spans.withColumn("spans", _let(F.col("spans"), _merged)), "repeated-spans"
    )


def _remove_spans(lines: Column, spans: Column) -> Column:
    starts = F.array_prepend(F.transform(spans, lambda span: span["last"] + 1), 0)
    stops = F.array_append(spans["first"], F.size(lines))
    retained_slices = F.zip_with(
        starts, stops, lambda start, stop: F.slice(lines, start + 1, stop - start)
    )
    return F.array_join(F.flatten(retained_slices), "\n")


def remove_repeated_lines(documents: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove from ``text`` every line in a window of consecutive lines that duplicates an earlier window.

    Lines are split on line feeds and compared after trimming ASCII whitespace. Blank lines do not count towards the
    window size, but are removed along with a window that encloses them. "Earlier" means in a document with a smaller
    ``doc_id``, or earlier in the same document. Adds ``removed_spans``, the zero-based first and last line of each
    removed span, and ``n_removed_lines``.

    Every row is returned, even if all its text is removed. Null, empty and short texts are unchanged, and run time is
    linear in text length. Null ids sort last, and ties on id are broken by fingerprint. Rows with the same id and text
    are treated as one document and get the same result. Empty input gives empty output. Other columns pass through,
    except that existing columns with the same names as the new ones are replaced.
    """
    if window_lines < 1:
        raise ValueError("window_lines must be at least 1")
    input_df = documents.drop("removed_spans", "n_removed_lines")
    keyed = input_df.select("doc_id", fingerprint(), F.struct("*").alias("given"))
    # The spans grow with the corpus, so never broadcast them. This gives trial runs the same plan as full runs.
    joined = join_per_group(
        keyed,
        _find_repeated_spans(documents, window_lines).hint("merge"),
        _DOCUMENT_KEYS,
        "left",
    )

    spans = F.coalesce("spans", F.array())
    text = F.col("given.text")
    columns = {name: F.col("given")[name] for name in input_df.columns}
    deduplicated_text = _let(
        F.split(text, "\n"), lambda lines: _remove_spans(lines, spans)
    )
    columns["text"] = F.when(F.size(spans) == 0, text).otherwise(deduplicated_text)
    columns["removed_spans"] = spans
    columns["n_removed_lines"] = F.aggregate(
        spans, F.lit(0), lambda acc, span: acc + span["last"] - span["first"] + 1
    )
    return joined.select(*(column.alias(name) for name, column in columns.items()))
