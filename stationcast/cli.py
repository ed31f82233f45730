"""Command-line interface for running the full workflow or a single stage."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Sequence
from pathlib import Path

from stationcast.plans.workflow import Workflow
from stationcast.session import start_session
from stationcast.settings import Paths, RunSettings, apply_overrides
from stationcast.sources.store import VersionedTable

# Maps each stage name to its help text and a handler that takes the workflow and the parsed arguments.
STAGES = {
    "run": (
        "prepare, explore, then forecast and explain one location",
        lambda workflow, args: workflow.run(args.location),
    ),
    "prepare": (
        "build the processed table from the raw readings",
        lambda workflow, args: workflow.prepare(args.afresh),
    ),
    "overview": (
        "the processed table's key figures",
        lambda workflow, _: workflow.overview(),
    ),
    "schema": (
        "the processed table's columns and their types",
        lambda workflow, _: workflow.schema(),
    ),
    "locations": (
        "the processed table's locations",
        lambda workflow, _: workflow.locations(),
    ),
    "explore": (
        "write the tables behind all charts and maps",
        lambda workflow, _: workflow.explore(),
    ),
    "forecast": (
        "forecast one location",
        lambda workflow, args: workflow.dashboard().forecast(args.location),
    ),
    "explain": (
        "explain one location's model",
        lambda workflow, args: workflow.dashboard().explanation(args.location),
    ),
    "forecast-all": (
        "fit and forecast every location",
        lambda workflow, _: workflow.forecast_all(),
    ),
    "explain-all": (
        "explain the models that forecast-all has kept",
        lambda workflow, _: workflow.explain_all(),
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stationcast",
        epilog="stages:\n"
        + "\n".join(f"  {name:<14}{summary}" for name, (summary, _) in STAGES.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("stage", choices=STAGES, metavar="stage")
    parser.add_argument(
        "--folder",
        required=True,
        help="where the processed table and all results are kept",
    )
    parser.add_argument(
        "--raw", help="raw readings: a .parquet table, or a CSV file or folder"
    )
    parser.add_argument(
        "--processed-csv",
        help="a table that is processed already, to take instead of --raw",
    )
    parser.add_argument(
        "--afresh",
        action="store_true",
        help="let prepare replace a saved processed table",
    )
    parser.add_argument("--location", help="default: the most observed one")
    parser.add_argument("--horizon", type=int, help="days to forecast")
    parser.add_argument(
        "--test-share",
        type=float,
        help="share of each location's days that is held out",
    )
    parser.add_argument("--model", help="the tree model to explain")
    parser.add_argument(
        "--settings",
        type=Path,
        help="a JSON file of further settings, nested as in RunSettings",
    )
    parser.add_argument(
        "--csv", metavar="FOLDER", help="also write the stage's result there as CSV"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print",
    )
    return parser


def _resolve_settings(args: argparse.Namespace) -> RunSettings:
    def get_overrides(*names: str) -> dict:
        return {
            name: getattr(args, name)
            for name in names
            if getattr(args, name) is not None
        }

    settings = apply_overrides(
        RunSettings(), json.loads(args.settings.read_text()) if args.settings else {}
    )
    return apply_overrides(
        settings,
        {
            "service": {
                "forecast": get_overrides("horizon", "test_share"),
                "explanation": get_overrides("model"),
            }
        },
    )


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        settings = _resolve_settings(args)
        workflow = Workflow(
            start_session(),
            Paths.under(args.folder, args.raw, args.processed_csv),
            settings,
        )
        result = STAGES[args.stage][1](workflow, args)
    except (FileNotFoundError, ValueError) as error:
        print(f"stationcast: {error}", file=sys.stderr)
        return 1
    result.show(args.show, truncate=False)
    if args.csv:
        print(
            "CSV written to",
            VersionedTable(workflow.spark, args.csv).export_csv(result),
        )
    return 0
