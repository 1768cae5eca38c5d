"""Subject-by-SNP matrix partitioned into blocks of subjects, for workloads based on matrix multiplication.

Spark shuffles whole genotype lines, at about two bytes per cell, and each task parses only its own block.
Subjects in the same file share the same SNPs, so blocks are formed within files and are nearly dense.
Large files are split into enough blocks to keep each within the limits below.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from locusloom.functions.batches import Columns, map_batches, map_groups
from locusloom.functions.sql import exprs
from locusloom.functions.text import DECIMAL_PATTERN
from locusloom.operators.genotypes import merge_cells
from locusloom.runtime import checkpoint, salted_join, with_group_aggregates
from locusloom.sources.genotype_files import GenotypeFiles

SUBJECTS_PER_BLOCK = 1024
CELLS_PER_BLOCK = 2_000_000

BLOCK_KEYS = ["batch", "block"]

# Project a subject line to the matrix row schema, excluding PTID.
_RAW_LINE_EXPRS = (
    "string(NULL) AS snp_header",
    "line_text",
    "n_snp_columns AS width",
    "array(file_name) AS file_names",
)

# Serialise a ``cells`` array of (SNP, cell) structs to a matrix row with its own header.
JOINED_CELL_EXPRS = (
    "array_join(cells.SNP, ',') AS snp_header",
    "array_join(cells.cell, ',', '') AS line_text",
    "size(cells) AS width",
)

# Metadata for a subset of a block's SNPs: equal-length arrays keyed by name, including each SNP's ``column`` index.
SnpDetails = dict[str, np.ndarray]


def _parse_lines(lines: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Parse lines into a flat dosage array (NaN where invalid) and the start offset of each line.

    Cells are dictionary-encoded so that each distinct string is parsed only once.
    """
    cells = pc.split_pattern(lines.combine_chunks(), ",")
    encoded = cells.flatten().dictionary_encode()
    values = np.array(
        [
            float(x) if re.fullmatch(DECIMAL_PATTERN, x) else np.nan
            for x in encoded.dictionary.to_pylist()
        ]
    )
    dosages = np.where((values >= 0) & (values <= 2), values, np.nan)
    return dosages[encoded.indices.to_numpy()], cells.offsets.to_numpy()


def to_hard_calls(dosages: np.ndarray) -> np.ndarray:
    """Round dosages half up to 0, 1 or 2, preserving NaN."""
    return np.where(
        np.isnan(dosages),
        np.float32("nan"),
        np.add(dosages >= 0.5, dosages >= 1.5, dtype=np.float32),
    )


def chunk_indices(length: int, size: int) -> list[np.ndarray]:
    """Split ``range(length)`` into chunks of at most ``size`` indices."""
    return [
        np.arange(start, min(start + size, length)) for start in range(0, length, size)
    ]


class Block:
    """Parsed rows of a ``GenotypeMatrix``, stored as one dense submatrix per distinct header.

    A subject row uses its own ``snp_header`` if set, otherwise its file's header from a row with a null PTID.
    ``subjects`` is sorted by PTID, and ``snps`` follows the column order of the most frequent header.
    """

    def __init__(self, table: pa.Table):
        self._rows = table.filter(table["PTID"].is_valid()).sort_by("PTID")
        self.subjects = self.feature("PTID")
        header_rows = table.filter(table["PTID"].is_null())
        header_by_file = dict(
            zip(
                header_rows["file_name"].to_pylist(),
                header_rows["snp_header"].to_pylist(),
            )
        )
        rows_by_header = defaultdict(list)
        for i, row in enumerate(
            self._rows.select(["file_name", "snp_header"]).to_pylist()
        ):
            rows_by_header[
                row["snp_header"] or header_by_file[row["file_name"]]
            ].append(i)
        self._columns: dict[str, int] = {}
        self._sheets = []
        values, offsets = _parse_lines(self._rows["line_text"])
        for header, rows in sorted(
            rows_by_header.items(), key=lambda item: -len(item[1])
        ):
            names, rows = header.split(","), np.array(rows)
            columns = np.array(
                [
                    self._columns.setdefault(name, len(self._columns))
                    for name in names
                    if name
                ]
            )
            order = np.argsort(columns, kind="stable")
            cell_idx = (
                offsets[rows, None] + np.flatnonzero(list(map(bool, names)))[order]
            )
            submatrix = np.where(
                cell_idx < offsets[rows + 1, None],
                values.take(cell_idx, mode="clip"),
                np.nan,
            )
            self._sheets.append((rows, columns[order], submatrix))
        self.snps = np.array(list(self._columns), object)

    def feature(self, name: str) -> np.ndarray:
        """Return a column of the subject rows as a NumPy array."""
        return self._rows[name].to_numpy()

    def column_runs(self, size: int = 1024) -> list[np.ndarray]:
        """Split the column indices into chunks small enough to materialise as dense matrices."""
        return chunk_indices(len(self.snps), size)

    def columns_of(self, snps: Iterable[str]) -> np.ndarray:
        """Return each SNP's column index. SNPs not in the block map to -1, which ``dense`` treats as absent."""
        return np.array([self._columns.get(name, -1) for name in snps], int)

    def dense(self, columns: np.ndarray, absent: float = np.nan) -> np.ndarray:
        """Return a dense dosage matrix for the given distinct columns.

        Missing dosages are NaN. Where a subject has no cell for a SNP, the fill value is ``absent``.
        """
        matrix = np.full((len(self.subjects), len(columns)), absent)
        for rows, submatrix_columns, submatrix in self._sheets:
            positions = np.searchsorted(submatrix_columns, columns, "right") - 1
            matched_idx = np.flatnonzero(submatrix_columns[positions] == columns)
            matrix[np.ix_(rows, matched_idx)] = submatrix[:, positions[matched_idx]]
        return matrix

    def column_sizes(self) -> np.ndarray:
        """Count the subjects that have a cell for each SNP, including cells with missing dosages."""
        return sum(
            np.bincount(columns, minlength=len(self.snps)) * len(rows)
            for rows, columns, _ in self._sheets
        )


def iter_blocks(batch: pa.RecordBatch, size: int = 256) -> Iterator[Block]:
    """Slice a batch of matrix rows into blocks, for operations that do not depend on how subjects are grouped."""
    for start in range(0, len(batch), size):
        yield Block(pa.Table.from_batches([batch.slice(start, size)]))


@dataclass(frozen=True)
class GenotypeMatrix:
    """The dosages of ``genotypes.subject_dosages``, stored as one row of comma-separated text per subject.

    ``rows`` contains ``PTID``, ``line_text``, ``width`` (number of SNPs) and ``file_names`` (widest file first).
    ``snp_header`` is set only on rows merged from multiple lines.
    """

    files: GenotypeFiles
    rows: DataFrame
    subjects_per_block: int = SUBJECTS_PER_BLOCK

    @classmethod
    def from_files(
        cls, files: GenotypeFiles, subjects_per_block: int = SUBJECTS_PER_BLOCK
    ) -> "GenotypeMatrix":
        """Build the matrix, merging the lines of subjects genotyped more than once and leaving the rest unchanged."""
        unique_lines, duplicate_lines = files.by_repetition(
            files.subject_lines.where("n_snp_columns > 0")
        )
        merged_cells = (
            merge_cells(files.retyped_cells())
            .groupBy("PTID")
            .agg(
                *exprs(
                    "sort_array(collect_list(struct(column_no, SNP, string(dosage) AS cell))) AS cells"
                )
            )
        )
        source_files = duplicate_lines.groupBy("PTID").agg(
            *exprs(
                "sort_array(collect_set(struct(-n_snp_columns, file_name))).file_name AS file_names"
            )
        )
        merged_rows = merged_cells.join(source_files, "PTID").selectExpr(
            "PTID", *JOINED_CELL_EXPRS, "file_names"
        )
        return cls(
            files,
            checkpoint(
                unique_lines.selectExpr("PTID", *_RAW_LINE_EXPRS).union(merged_rows)
            ),
            subjects_per_block,
        )

    def unmerged(self) -> "GenotypeMatrix":
        """Return a matrix that treats each source line as a separate subject. ``owner`` holds the original PTID."""
        lines = self.files.subject_lines.where("PTID IS NOT NULL AND n_snp_columns > 0")
        line_id_expr = "concat(file_name, ':', line_no) AS PTID"
        return replace(
            self, rows=lines.selectExpr(line_id_expr, *_RAW_LINE_EXPRS, "PTID AS owner")
        )

    def with_columns(self, *expressions: str) -> "GenotypeMatrix":
        """Add columns defined by aliased SQL expressions."""
        return replace(self, rows=self.rows.selectExpr("*", *expressions))

    def with_subjects(self, subjects: DataFrame, on: str = "PTID") -> "GenotypeMatrix":
        """Inner join the matrix rows to ``subjects``, which must have one row per subject."""
        return replace(self, rows=self.rows.join(subjects, on))

    def rows_with_headers(self) -> DataFrame:
        """Attach the SNP header to every row so that ``iter_blocks`` can parse it in any partition."""
        rows = self.rows.selectExpr("*", "file_names[0] AS file_name").drop(
            "file_names"
        )
        headers = self.files.headers.select("file_name", "snp_header AS file_header")
        joined = salted_join(rows, headers, ["file_name"], spread_by="PTID")
        return joined.withColumn(
            "snp_header", coalesce("snp_header", "file_header")
        ).drop("file_header")

    def map_rows(
        self, func: Callable[[Block], Iterable[Columns]], schema: str
    ) -> DataFrame:
        """Apply ``func`` to arbitrary blocks of rows within each partition."""

        def process_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
            for block in iter_blocks(batch):
                yield from func(block)

        return map_batches(self.rows_with_headers(), process_batch, schema)

    def snp_sums(
        self, sum_func: Callable[[Block, np.ndarray], Sequence[np.ndarray]], *names: str
    ) -> DataFrame:
        """Compute the named totals per ``SNP`` from the partial sums ``sum_func`` returns per block and column chunk.

        Rows are grouped by file first, because a block of subjects from many files would be very sparse.
        """

        def compute_partial_sums(block: Block) -> Iterator[Columns]:
            for columns in block.column_runs():
                yield dict(
                    zip(names, np.array(sum_func(block, columns), float)),
                    SNP=block.snps[columns],
                )

        partial_sums = self.in_blocks().map(
            compute_partial_sums,
            ", ".join(["SNP string", *(f"{name} double" for name in names)]),
        )
        return partial_sums.groupBy("SNP").agg(
            *exprs(*(f"sum({name}) AS {name}" for name in names))
        )

    def in_blocks(self, batch: str = "file_names[0]") -> "Blocks":
        """Hash-partition subjects into balanced blocks within each ``batch`` (by default, their widest file)."""
        rows = self.rows.selectExpr("*", f"{batch} AS batch")
        n_blocks_expr = f"greatest(count(*) / {self.subjects_per_block}, sum(width) / {CELLS_PER_BLOCK})"
        with_n_blocks = with_group_aggregates(
            rows, ["batch"], f"int(ceil({n_blocks_expr})) AS n_blocks"
        )
        return Blocks(
            self.files,
            with_n_blocks.selectExpr(
                "*", "int(pmod(xxhash64(PTID), n_blocks)) AS block"
            ),
        )


@dataclass(frozen=True)
class Blocks:
    """Matrix rows annotated with their ``batch``, the batch's ``n_blocks`` and their ``block`` index."""

    files: GenotypeFiles
    rows: DataFrame

    def snps(self) -> DataFrame:
        """Return the distinct (batch, block, SNP) rows from the headers of each block's files."""
        block_files = self.rows.selectExpr(
            *BLOCK_KEYS, "explode(file_names) AS file_name"
        ).distinct()
        return (
            self.files.with_each_snp(block_files)
            .select(*BLOCK_KEYS, "SNP")
            .dropna()
            .distinct()
        )

    def contents(self) -> DataFrame:
        """Return the input for each ``Block``: its subject rows and one copy of each required header."""
        rows = self.rows.selectExpr("*", "file_names[0] AS file_name").drop(
            "file_names"
        )
        header_keys = (
            rows.where("snp_header IS NULL")
            .select(*BLOCK_KEYS, "n_blocks", "file_name")
            .distinct()
        )
        headers = header_keys.join(
            self.files.headers.select("file_name", "snp_header").as_lookup(),
            "file_name",
        )
        return rows.unionByName(headers, allowMissingColumns=True)

    def map(self, func: Callable[[Block], Iterable[Columns]], schema: str) -> DataFrame:
        """Group rows by block and apply ``func`` to each block."""
        return self._map_blocks(
            self.contents(), lambda group: func(Block(group)), schema
        )

    def map_with_details(
        self,
        details: DataFrame,
        func: Callable[[Block, SnpDetails], Iterable[Columns]],
        schema: str,
    ) -> DataFrame:
        """Like ``map``, but also pass the block's rows of ``details`` to ``func``.

        ``details`` is a subset of ``snps()`` with extra columns. Blocks with no matching rows are skipped.
        """
        detail_columns = [name for name in details.columns if name not in BLOCK_KEYS]

        def process_group(group: pa.Table) -> Iterator[Columns]:
            detail_rows = group.filter(group["SNP"].is_valid())
            if len(detail_rows):
                block = Block(group.filter(group["SNP"].is_null()))
                snps = {name: detail_rows[name].to_numpy() for name in detail_columns}
                yield from func(block, snps | {"column": block.columns_of(snps["SNP"])})

        return self._map_blocks(
            self.contents().unionByName(details, allowMissingColumns=True),
            process_group,
            schema,
        )

    def _map_blocks(
        self,
        rows: DataFrame,
        func: Callable[[pa.Table], Iterable[Columns]],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block's rows.

        A task sorts all of its blocks before processing the first, so the task count scales with the input files.
        """
        return map_groups(rows, BLOCK_KEYS, func, schema, min_tasks=self.files.n_tasks)
