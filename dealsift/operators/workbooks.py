"""Parse tracker workbooks from raw rows (workbook_id, sheet_name, row_no, cells) with varying column orders.

Each workbook's layout is resolved once from its header row and then joined to its data rows. A workbook is never
collected into a single partition, so its size is not a constraint.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from dealsift import taxonomy
from dealsift.frames import aggregate, evaluate_once
from dealsift.functions import cells
from dealsift.functions.sql import array, literal
from dealsift.operators.salting import salted_join
from dealsift.operators.tracker import prepare_ticks

# Surrogate key that identifies a sheet row as a tracker entry.
ENTRY_ID = "xxhash64(workbook_id, row_no) AS entry_id"

_KNOWN_HEADINGS = list(taxonomy.HEADING_TO_COLUMN)
_HAS_DESCRIPTION = (
    f"array_position(headings, {literal(taxonomy.DESCRIPTION_HEADING)}) > 0"
)


@dataclass(frozen=True)
class SheetRange:
    """The 1-based cell range of a workbook's table. Defaults to sheet Data, header row 5, columns D:AW."""

    sheet: str = "Data"
    header_row: int = 5
    first_column: int = 4
    last_column: int = 49

    @property
    def is_header(self) -> str:
        """SQL predicate that matches the header row."""
        return f"(sheet_name = {literal(self.sheet)} AND row_no = {self.header_row})"

    @property
    def is_data(self) -> str:
        """SQL predicate that matches the data rows below the header."""
        return f"(sheet_name = {literal(self.sheet)} AND row_no > {self.header_row})"

    @property
    def cells(self) -> str:
        """SQL expression that slices a row's cells to the column range."""
        return f"slice(cells, {self.first_column}, {self.last_column - self.first_column + 1})"


TRACKER_RANGE = SheetRange()


def extract_cells(
    sheet_rows: DataFrame, sheet_range: SheetRange = TRACKER_RANGE
) -> DataFrame:
    """Return every non-missing cell in the range with its position and column heading."""
    rows = _join_data_rows(
        sheet_rows, _select_headers(sheet_rows, sheet_range), sheet_range
    )
    populated = rows.selectExpr("*", "posexplode(cells) AS (place, cell)").filter(
        f"NOT {cells.is_missing('cell')}"
    )
    return populated.selectExpr(
        "workbook_id",
        "row_no",
        f"place + {sheet_range.first_column} AS column_no",
        "get(headings, place) AS heading",
        "cell",
    )


def validate_headings(
    sheet_rows: DataFrame, sheet_range: SheetRange = TRACKER_RANGE
) -> DataFrame:
    """Check each workbook for the sheet, header row and description column, and list its missing headings."""
    workbooks = aggregate(
        sheet_rows.selectExpr(
            "*", f"if({sheet_range.is_header}, {sheet_range.cells}, NULL) AS header"
        ).drop("cells"),
        ["workbook_id"],
        has_sheet=f"bool_or(sheet_name = {literal(sheet_range.sheet)})",
        has_header=f"bool_or({sheet_range.is_header})",
        data_rows=f"count_if({sheet_range.is_data})",
        headings="coalesce(first(header, true), array())",
    )
    missing_group_exprs = (
        f"if({_has_all_headings(flags)} OR {_has_all_headings([label])}, NULL, {literal(label)})"
        for label, flags in taxonomy.TICK_GROUPS.items()
    )
    return workbooks.selectExpr(
        "* EXCEPT (headings)",
        f"{_HAS_DESCRIPTION} AS has_description",
        f"{_missing_headings(taxonomy.FLAG_HEADINGS)} AS absent_ticks",
        f"{_missing_headings(taxonomy.FREE_TEXT_LABELS)} AS absent_labels",
        f"array_compact({array(missing_group_exprs)}) AS absent_groups",
    )


def prepare_rows(
    sheet_rows: DataFrame, sheet_range: SheetRange = TRACKER_RANGE
) -> DataFrame:
    """Convert data rows to the prepared tracker schema, skipping workbooks that lack any flag heading.

    Extra columns vary between workbooks, so their non-null cells are stored as JSON in `other_cells`.
    """
    layouts = _with_heading_indices(
        _select_headers(sheet_rows, sheet_range).filter(
            _has_all_headings(taxonomy.FLAG_HEADINGS)
        )
    ).selectExpr(
        "*",
        f"array_except(sequence(0, {sheet_range.last_column - sheet_range.first_column}), places) AS other_places",
    )
    other_cells_expr = f"""to_json(transform(
        filter(other_places, place -> get(cells, place) IS NOT NULL),
        place -> named_struct(
            'column_no', place + {sheet_range.first_column}, 'heading', get(headings, place), 'cell', cells[place])))"""
    columns = [
        f"{_cell_expr(heading)} AS {column}"
        for heading, column in taxonomy.HEADING_TO_COLUMN.items()
    ]
    rows = _with_known_cells(_join_data_rows(sheet_rows, layouts, sheet_range))
    keys = [ENTRY_ID, "workbook_id", "row_no"]
    return prepare_ticks(
        rows.selectExpr(*keys, *columns, f"{other_cells_expr} AS other_cells")
    )


def build_lenient_examples(
    sheet_rows: DataFrame, sheet_range: SheetRange = TRACKER_RANGE
) -> DataFrame:
    """Build training examples from every workbook with a description column, even if other headings are missing.

    Labels with no column default to 0. A group's flags are used only if the workbook has all of its flag columns.
    """
    group_complete_exprs = [
        f"{_has_all_headings(flags)} AS ticks_decide_{taxonomy.LABEL_COLUMNS[label]}"
        for label, flags in taxonomy.TICK_GROUPS.items()
    ]
    layouts = _with_heading_indices(
        _select_headers(sheet_rows, sheet_range).filter(_HAS_DESCRIPTION)
    )
    rows = _join_data_rows(
        sheet_rows,
        layouts.selectExpr("workbook_id", "places", *group_complete_exprs),
        sheet_range,
    )
    rows = _with_known_cells(rows)

    label_exprs = []
    for label, column in taxonomy.LABEL_COLUMNS.items():
        is_present = cells.is_not_blank(_cell_expr(label))
        if label in taxonomy.TICK_GROUPS:
            any_flag_set = " OR ".join(
                cells.is_ticked(_cell_expr(flag))
                for flag in taxonomy.TICK_GROUPS[label]
            )
            is_present = f"if(ticks_decide_{column}, {any_flag_set}, {is_present})"
        label_exprs.append(f"int({is_present})")
    examples = rows.selectExpr(
        "workbook_id",
        "row_no",
        f"{_cell_expr(taxonomy.DESCRIPTION_HEADING)} AS description",
        f"{array(label_exprs)} AS truth",
    )
    return examples.filter(f"NOT {cells.is_missing('description')}")


def _select_headers(sheet_rows: DataFrame, sheet_range: SheetRange) -> DataFrame:
    return sheet_rows.filter(sheet_range.is_header).selectExpr(
        "workbook_id", f"{sheet_range.cells} AS headings"
    )


def _with_heading_indices(headers: DataFrame) -> DataFrame:
    """Add `places`: the 0-based index of each known heading's first occurrence, or -1 if it is missing."""
    indices_expr = f"transform({literal(_KNOWN_HEADINGS)}, heading -> int(array_position(headings, heading)) - 1)"
    return evaluate_once(headers, places=indices_expr)


def _join_data_rows(
    sheet_rows: DataFrame, layouts: DataFrame, sheet_range: SheetRange
) -> DataFrame:
    rows = sheet_rows.filter(sheet_range.is_data).selectExpr(
        "workbook_id", "row_no", f"{sheet_range.cells} AS cells"
    )
    return salted_join(rows, layouts, "workbook_id", spread_by="row_no")


def _with_known_cells(rows: DataFrame) -> DataFrame:
    """Add `known`: the cell values for the known headings, in the same order for every workbook."""
    return evaluate_once(rows, known="transform(places, place -> get(cells, place))")


def _cell_expr(heading: str) -> str:
    return f"get(known, {_KNOWN_HEADINGS.index(heading)})"


def _missing_headings(headings: Iterable[str]) -> str:
    return f"array_except({literal(headings)}, headings)"


def _has_all_headings(headings: Iterable[str]) -> str:
    return f"(size({_missing_headings(headings)}) = 0)"
