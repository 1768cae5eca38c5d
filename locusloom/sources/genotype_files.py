"""Read and write wide genotype CSV files: a header, then one line per subject with one cell per SNP.

The files are never read as one Spark column per SNP. Each line stays a string until it is zipped with
its file's header and exploded, so files may be of any width and may have different columns.
"""

import warnings
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from locusloom.functions.batches import MAX_TASKS
from locusloom.functions.sql import exprs, literal, evaluate_once
from locusloom.runtime import (
    ROWS_PER_TASK,
    Measured,
    broadcast_if_small,
    materialize_with_metrics,
    salted_join,
    size_aware_join,
)
from locusloom.sources.lines import FOLDER_NAME_SQL, read_lines, spread

# Placeholder (the ASCII unit separator) for commas inside quoted cells, so a line can be split on its delimiters.
_INNER_COMMA = r"'\u001F'"

# Maximum columns and lines in a patch (a rectangular block of a file), and the target input size per melt task.
PATCH_COLUMNS = 1024
PATCH_LINES = 1024
_BYTES_PER_TASK = 4 << 20

# For files with few lines, a task's per-SNP state is larger than its input, so tasks are also sized by column count.
_COLUMNS_PER_TASK = 16_384

# Lines are smaller than their per-cell aggregates, so a join-only task gets this multiple of the usual input size.
_TASK_SHARES_PER_JOIN = 4

# ``lot`` is the batch ID: cells in the same batch share a partition. ``whole`` means no other batch has their SNP.
BATCH_COLUMNS = ("lot", "whole")
_LOT_OF_PATCH = "xxhash64(file_name, stretch, run) AS lot"

# Maximum number of batches that one subject's cells from a single patch are repartitioned into.
_SNP_GROUPS = 32


def _line_chunks_sql(line: str) -> str:
    """Build SQL that splits a line into enough chunks of ``PATCH_COLUMNS`` cells to cover the header's ``n_columns``."""
    n_chunks = f"int(ceil(n_columns / {PATCH_COLUMNS}))"
    chunks = f"regexp_extract_all(concat({line}, ','), '(?:[^,]*+,){{1,{PATCH_COLUMNS}}}+', 0)"
    return f"if({n_chunks} = 1, array({line}), slice(concat({chunks}, array_repeat('', {n_chunks})), 1, {n_chunks}))"


def _unquote_cells(lines: DataFrame) -> DataFrame:
    """Strip the CSV quoting from the cells of each line."""
    cells = (
        """regexp_extract_all(concat(line_text, ','), '("(?:[^"]++|"")*+"|[^,]*+),')"""
    )
    unquoted_cell = f"""replace(replace(substr(cell, 2, length(cell) - 2), '""', '"'), ',', {_INNER_COMMA})"""
    unquoted_line = f"""array_join(transform({cells}, cell -> if(cell LIKE '"%"', {unquoted_cell}, cell)), ',')"""
    # Fast path: nearly all lines quote every cell or none and have no embedded commas or quotes, so skip the split.
    requoted = """concat('"', replace(bare, ',', '","'), '"')"""
    stripped_df = lines.selectExpr(
        "*", evaluate_once("""replace(line_text, '"', '')""", "bare")
    )
    line_expr = f"if(line_text = bare OR line_text = {requoted}, bare, {unquoted_line})"
    return stripped_df.selectExpr(
        "file_name", "line_no", evaluate_once(line_expr, "line_text")
    )


class GenotypeFiles:
    """Views of a set of genotype files, built from a DataFrame of numbered lines.

    SNP columns are those named in ``snp_columns``, or by default those whose name contains ``rs``.
    The ``subject`` column is always renamed to ``PTID``. If ``quoted`` is set, any cell may be
    enclosed in double quotes, and may then contain commas and escaped (doubled) quotes.
    """

    def __init__(
        self,
        lines: DataFrame,
        subject: str = "PTID",
        snp_columns: Sequence[str] | None = None,
        quoted: bool = False,
    ):
        self._lines = lines
        self._subject = subject
        self._quoted = quoted
        self._is_snp = (
            "contains(name, 'rs')"
            if snp_columns is None
            else f"name IN ({', '.join(map(literal, snp_columns)) or 'NULL'})"
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str, **options) -> "GenotypeFiles":
        return cls(read_lines(spark, path), **options)

    @cached_property
    def headers(self) -> Measured:
        """The parsed headers, one row per file.

        ``snp_names`` has one entry per column, null for non-SNP columns. ``snp_header`` is its comma-separated form.
        """
        headers = materialize_with_metrics(
            self._plain(self._lines.where("line_no = 1"))
            .selectExpr(
                "file_name",
                f"transform(split(line_text, ','), name -> {self._value('name')}) AS names",
            )
            .selectExpr(
                "*",
                f"transform(names, name -> CASE WHEN {self._is_snp} THEN name END) AS snp_names",
            )
            .selectExpr("*", "array_compact(snp_names) AS snps")
            .selectExpr(
                "file_name",
                "size(names) AS n_columns",
                "size(snps) AS n_snp_columns",
                "size(array_distinct(snps)) < size(snps) AS repeats_a_snp",
                f"int(array_position(names, {literal(self._subject)})) AS subject_column",
                "snp_names",
                f"array_join(transform(snp_names, name -> replace(name, ',', {_INNER_COMMA})), ',', '') AS snp_header",
            ),
            "max(subject_column) AS last_subject_column",
            "nvl(sum(n_columns), 0) AS all_columns",
        )
        if headers.figures["last_subject_column"] == 0:
            warnings.warn(
                f"No genotype file has the column {self._subject}. Are the headers quoted?",
                stacklevel=3,
            )
        return headers

    def _plain(self, lines: DataFrame) -> DataFrame:
        return _unquote_cells(lines) if self._quoted else lines

    def _value(self, cell: str) -> str:
        return f"replace({cell}, {_INNER_COMMA}, ',')" if self._quoted else cell

    @cached_property
    def subject_lines(self) -> DataFrame:
        """All non-empty data lines, each with its ``PTID`` and its file's ``headers`` columns."""
        return self._with_subject(self._lines, self.headers)

    @cached_property
    def _bare_lines(self) -> DataFrame:
        """The data lines with ``PTID`` but no SNP names, repartitioned across all cores if the input is small."""
        return self._with_subject(
            spread(self._lines, in_runs=True),
            self.headers.select("file_name", "subject_column"),
        )

    @cached_property
    def lines_to_patch(self) -> DataFrame:
        """The subject lines with the columns ``melt_patches`` needs. Omitting the header keeps joins cheap."""
        return self._with_subject(
            self._lines, self.headers.select("file_name", "subject_column", "n_columns")
        )

    @cached_property
    def _line_runs(self) -> Measured:
        line_blocks = self._lines.groupBy(
            *exprs("file_name", f"line_no div {PATCH_LINES} AS run")
        )
        return materialize_with_metrics(
            line_blocks.agg(*exprs("sum(octet_length(line_text)) AS size")),
            "nvl(sum(size), 0) AS text_bytes",
        )

    @cached_property
    def n_tasks(self) -> int:
        """The number of partitions for the patches. It scales with the input to keep partition size stable."""
        cores = self._lines.sparkSession.sparkContext.defaultParallelism
        n_tasks_by_size = self._line_runs.figures["text_bytes"] // _BYTES_PER_TASK
        return min(
            max(
                cores,
                n_tasks_by_size,
                self.headers.figures["all_columns"] // _COLUMNS_PER_TASK,
            ),
            MAX_TASKS,
        )

    @property
    def _n_header_tasks(self) -> int:
        return max(
            self.headers.n_tasks, self.headers.figures["all_columns"] // ROWS_PER_TASK
        )

    @cached_property
    def _header_stretches(self) -> Measured:
        snp_names_expr = f"transform(split(names, ','), name -> nullif({self._value('name')}, '')) AS snp_names"
        headers = self.headers.select(
            "file_name",
            f"posexplode({_line_chunks_sql('snp_header')}) AS (stretch, names)",
        )
        return headers.select("file_name", "stretch", snp_names_expr)

    @cached_property
    def _located_stretches(self) -> Measured:
        """``_header_stretches`` plus two per-SNP arrays: ``n_patches``, and ``home``, one such patch's batch ID."""
        n_tasks = self._n_header_tasks
        block_stats = self._line_runs.frame.groupBy("file_name").agg(
            *exprs("min(run) AS run", "count(*) AS n_runs")
        )
        chunk_keys = "stretch_id", "file_name", "stretch"
        window_exprs = (
            "sum(n_runs) OVER (PARTITION BY name) AS n_patches",
            "min(lot) OVER (PARTITION BY name) AS home",
        )
        array_exprs = (
            "columns.SNP AS snp_names",
            "columns.n_patches AS n_patches",
            "columns.home AS home",
        )
        return materialize_with_metrics(
            self._header_stretches.frame.selectExpr(
                "*", "monotonically_increasing_id() AS stretch_id"
            )
            .join(block_stats, "file_name")
            .repartition(n_tasks, "stretch_id")
            .selectExpr(
                *chunk_keys,
                "n_runs",
                _LOT_OF_PATCH,
                "posexplode(snp_names) AS (i, SNP)",
            )
            .selectExpr("*", "nvl(SNP, string(lot)) AS name")
            .repartition(n_tasks, "name")
            .selectExpr(*chunk_keys, "i", "SNP", *window_exprs)
            .repartition(n_tasks, "stretch_id")
            .groupBy(*chunk_keys)
            .agg(
                *exprs(
                    "sort_array(collect_list(struct(i, SNP, n_patches, home))) AS columns"
                )
            )
            .selectExpr("file_name", "stretch", *array_exprs)
        )

    def melt_patches(self, lines: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Repartition a subset of ``lines_to_patch`` into patches of adjacent lines and columns, then ``melt`` it.

        Each task gets few SNPs and many cells per SNP, regardless of file width or how a join partitioned the lines.
        """
        return self._melt_patches(lines, keep, self._header_stretches).drop("lot")

    def _melt_patches(
        self, lines: DataFrame, keep: Sequence[str], headers: Measured
    ) -> DataFrame:
        """Melt by patch, adding each cell's batch ID (``lot``) and its entry in any extra ``headers`` arrays."""
        chunks_expr = (
            f"posexplode({_line_chunks_sql('line_text')}) AS (stretch, line_text)"
        )
        chunks = lines.selectExpr(
            *dict.fromkeys(["file_name", *keep]),
            f"line_no div {PATCH_LINES} AS run",
            chunks_expr,
        )
        chunks = (
            chunks.selectExpr("*", _LOT_OF_PATCH)
            .repartition(self.n_tasks, "lot")
            .sortWithinPartitions("lot")
        )
        extra_arrays = headers.frame.drop("file_name", "stretch", "snp_names").columns
        if headers.can_broadcast:
            joined_df = chunks.join(headers.as_lookup(), ["file_name", "stretch"])
        else:
            patch_key = "struct(file_name, stretch, run)"
            patch_headers = headers.as_lookup().join(
                self._line_runs.select("file_name", "run").as_lookup(), "file_name"
            )
            patch_headers = patch_headers.selectExpr(
                _LOT_OF_PATCH, f"{patch_key} AS patch", "snp_names", *extra_arrays
            )
            joined_df = chunks.join(
                patch_headers.repartition(self.n_tasks, "lot").hint("merge"), "lot"
            )
            # Two patches may hash to the same batch ID. Using = would add a join key and reshuffle both sides.
            joined_df = joined_df.where(
                f"{patch_key} >= patch AND {patch_key} <= patch"
            )
        cells = melt(joined_df, [*keep, "lot", "stretch"], extra_arrays)
        column_no = f"stretch * {PATCH_COLUMNS} + column_no AS column_no"
        return cells.selectExpr(*keep, column_no, "SNP", "number", "lot", *extra_arrays)

    @cached_property
    def lines_to_melt(self) -> DataFrame:
        """The subject lines with the columns ``melt`` needs."""
        return self._with_snp_names(self._bare_lines)

    def _with_subject(self, lines: DataFrame, headers: Measured) -> DataFrame:
        padded = "concat(line_text, repeat(',', subject_column))"
        subject = f"nullif(substring_index(substring_index({padded}, ',', subject_column), ',', -1), '')"
        data_lines = self._plain(lines.where("line_no > 1 AND line_text != ''"))
        joined_df = salted_join(data_lines, headers, ["file_name"], spread_by="line_no")
        return joined_df.selectExpr("*", evaluate_once(self._value(subject), "PTID"))

    def _with_snp_names(self, lines: DataFrame) -> DataFrame:
        return salted_join(
            lines,
            self.headers.select("file_name", "snp_names"),
            ["file_name"],
            spread_by="line_no",
        )

    @cached_property
    def _retyped_subjects(self) -> DataFrame:
        return broadcast_if_small(
            self.subject_lines.where("PTID IS NOT NULL")
            .groupBy("PTID")
            .agg(*exprs("count(*) > 1 OR any(repeats_a_snp) AS retyped"))
            .where("retyped")
            .select("PTID")
        )

    def subjects(self) -> DataFrame:
        """Return the distinct ``PTID`` values that have cells, without melting."""
        return (
            self.subject_lines.where("PTID IS NOT NULL AND n_snp_columns > 0")
            .select("PTID")
            .distinct()
        )

    def snps(self, named_only: bool = False) -> DataFrame:
        """Return the distinct ``SNP`` names that have cells, without melting. ``named_only`` ignores null PTIDs."""
        lines = (
            self.subject_lines.where("PTID IS NOT NULL")
            if named_only
            else self.subject_lines
        )
        return (
            self.with_each_snp(lines.select("file_name").distinct())
            .select("SNP")
            .distinct()
        )

    def with_each_snp(self, rows: DataFrame) -> DataFrame:
        """Explode each row into one row per ``SNP`` column of its ``file_name``. Wide headers span multiple tasks."""
        joined_df = rows.join(self._header_stretches.as_lookup(), "file_name")
        repartitioned_df = joined_df.repartition(
            self._n_header_tasks, "file_name", "stretch"
        )
        return repartitioned_df.selectExpr(
            *rows.columns, "explode(snp_names) AS SNP"
        ).where("SNP IS NOT NULL")

    def cells(self) -> DataFrame:
        """Return the data in long format: one row per subject line and SNP column, with the raw cell value."""
        cells = melt(self.lines_to_melt, ["file_name", "line_no", "PTID"])
        return cells.selectExpr(
            "file_name",
            "line_no",
            "column_no",
            "PTID",
            "SNP",
            f"{self._value('number')} number",
        )

    def by_repetition(self, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split lines with a non-null PTID into those with unique (PTID, SNP) keys and those with possible duplicates.

        Nearly all subjects are genotyped once, so nearly all cells can skip the deduplication shuffle.
        """
        lines_with_ptid = lines.where("PTID IS NOT NULL")
        return tuple(
            lines_with_ptid.join(self._retyped_subjects, "PTID", how)
            for how in ("left_anti", "left_semi")
        )

    def retyped_cells(self) -> DataFrame:
        """Melt the possible duplicates from ``by_repetition``, partitioned evenly with duplicate keys co-located."""
        _, duplicate_lines = self.by_repetition(self.lines_to_patch)
        return self.melt_patches(duplicate_lines, ["file_name", "PTID"]).repartition(
            self.n_tasks, "PTID", "SNP"
        )

    def cells_by_repetition(
        self, subjects: Measured | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Melt both outputs of ``by_repetition``, keeping ``file_name``.

        If ``subjects`` (one row per PTID) is given, keep only those subjects and add their columns. The join runs
        on whole lines, before headers are attached, so it shuffles neither cells nor headers. Both outputs then
        also include ``BATCH_COLUMNS`` and are partitioned by ``lot`` into ``n_tasks`` partitions.
        """
        if not subjects:
            unique_df, _ = self.by_repetition(self._bare_lines)
            return (
                melt(self._with_snp_names(unique_df), ["file_name", "PTID"]),
                self.retyped_cells(),
            )
        keep = ["file_name", *subjects.frame.columns]
        unique_lines, duplicate_lines = self.by_repetition(self.lines_to_patch)
        n_join_tasks = max(subjects.n_tasks, self.n_tasks // _TASK_SHARES_PER_JOIN)
        # A duplicated subject may be a hot key, and Spark can only split skewed partitions in shuffles it plans itself.
        joined_dfs = size_aware_join(
            unique_lines, subjects, "PTID", n_join_tasks
        ), duplicate_lines.join(subjects.as_lookup(), "PTID")
        unique_df, duplicate_df = (
            self._melt_patches(lines, keep, self._located_stretches)
            for lines in joined_dfs
        )
        # Co-locate duplicates in their SNP's ``home`` batch, salted in proportion to the SNP's patch count.
        n_batches = "shiftleft(1L, int(log2(greatest(n_patches div 2, 1))))"
        batch_id_expr = f"home ^ pmod(xxhash64(PTID, pmod(xxhash64(SNP), {_SNP_GROUPS})), {n_batches}) AS lot"
        columns = *keep, "column_no", "SNP", "number", "n_patches = 1 AS whole"
        repartitioned_df = duplicate_df.selectExpr(*columns, batch_id_expr).repartition(
            self.n_tasks, "lot"
        )
        return unique_df.selectExpr(*columns, "lot"), repartitioned_df


def melt(
    subject_lines: DataFrame, keep: Sequence[str], extra_arrays: Sequence[str] = ()
) -> DataFrame:
    """Explode subject lines into ``column_no``, ``SNP`` and ``number``. Empty and missing cells are null.

    ``extra_arrays`` names additional arrays with one entry per CSV column, which are exploded alongside the cells.
    """
    zip_args = ", ".join(["snp_names", "cells", *extra_arrays])
    cell_exprs = (
        "pair.snp_names AS SNP",
        "nullif(pair.cells, '') AS number",
        *(f"pair.{name} AS {name}" for name in extra_arrays),
    )
    return (
        subject_lines.selectExpr(
            *keep, *extra_arrays, "snp_names", "split(line_text, ',') AS cells"
        )
        .selectExpr(*keep, f"posexplode(arrays_zip({zip_args})) AS (i, pair)")
        .selectExpr(*keep, "i + 1 AS column_no", *cell_exprs)
        .where("SNP IS NOT NULL")
    )


def read_genotype_shards(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read (ID, SNP, number) rows from shard files, adding the source file name as ``shard``.

    Only the rare lines with a quote go through the CSV parser; splitting the others directly is much faster.
    """
    parsed = """from_csv(value, 'ID string, SNP string, number string', map('escape', '"'))"""
    return (
        spark.read.text(paths)
        .where("NOT startswith(value, 'ID')")
        .selectExpr(
            "value",
            "_metadata.file_name AS shard",
            evaluate_once("bigint(substring_index(value, ',', 1))", "ID"),
        )
        .selectExpr("*", """contains(value, '"') AS is_quoted""")
        .selectExpr(
            "ID",
            f"if(is_quoted, {parsed}.SNP, substring_index(substring_index(value, ',', -2), ',', 1)) AS SNP",
            f"if(is_quoted, {parsed}.number, nullif(substring_index(value, ',', -1), '')) AS number",
            "shard",
        )
    )


def write_genotype_files(dosages: DataFrame, path: str, stretch: int = 4096) -> None:
    """Write one wide CSV per ``file_name``, in a subfolder named after it, with ``NA`` for missing dosages.

    ``dosages`` has one row per file and SNP: ``file_name``, ``line_no`` (the column order), ``SNP``,
    and the arrays ``sample_names`` and ``numbers``. Lines are assembled from chunks of ``stretch``
    columns, so no task holds more than one chunk of cells or one complete line.
    """

    def quote_cell_sql(cell: str) -> str:
        return f"""if({cell} RLIKE '[,"]', concat('"', replace({cell}, '"', '""'), '"'), {cell})"""

    def concat_cells_sql(order_by: str) -> str:
        return f"array_join(sort_array(collect_list(struct({order_by}, cells))).cells, ',') AS cells"

    labels = f"concat(array('PTID'), transform(sample_names, name -> {quote_cell_sql('name')})) AS label"
    column = f"concat(array({quote_cell_sql('SNP')}), cast(numbers AS array<string>)) AS cell"
    lines = (
        dosages.selectExpr(FOLDER_NAME_SQL, "line_no", labels, column)
        .selectExpr(
            "file_name",
            "line_no",
            "posexplode(arrays_zip(label, cell)) AS (row_no, pair)",
        )
        .selectExpr(
            "*",
            "pair.label",
            "coalesce(pair.cell, 'NA') AS cells",
            f"line_no div {stretch} AS stretch",
        )
        .groupBy("file_name", "row_no", "label", "stretch")
        .agg(*exprs(concat_cells_sql("line_no")))
        .groupBy("file_name", "row_no", "label")
        .agg(*exprs(concat_cells_sql("stretch")))
        .repartition("file_name")
        .sortWithinPartitions("file_name", "row_no")
        .selectExpr("file_name", "concat(label, ',', cells) AS line")
    )
    raw_text_options = {
        "sep": "\t",
        "quote": "",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    lines.write.partitionBy("file_name").option("partitionOverwriteMode", "static").csv(
        path, "overwrite", **raw_text_options
    )
