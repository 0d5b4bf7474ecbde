"""Command-line interface for the jobs: `python -m pillarcard <job> ...`."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from inspect import signature

from pillarcard.errors import InputError
from pillarcard.plans import deliveries, repair, score, spreadsheets, suggest, workflow
from pillarcard.runtime import build_session

JOBS: dict[str, Callable] = {
    "repair": repair.run_repair,
    "resume-repair": repair.resume_repair,
    "inventory": suggest.suggest_weights,
    "score": score.score,
    "score-directorates": score.score_directorates,
    "score-trains": score.score_to_train_workbooks,
    "first-scorecard": workflow.build_initial_scorecard,
    "repair-workbooks": spreadsheets.repair_workbooks,
    "inventory-workbooks": spreadsheets.suggest_weights_from_workbooks,
    "score-workbooks": spreadsheets.score_workbooks,
    "workbook-workflow": workflow.run_workbook_workflow,
    "check-delivery": deliveries.validate_delivery,
    "repair-in-place": deliveries.repair_in_place,
}

# Each job's CLI options and their defaults are derived from its function signature.
_INPUTS = {
    "inputs": "Parquet tables of measurements",
    "workbooks": ".xlsx files, or folders that hold them",
    "deliveries": "files, or folders whose every file is to be checked",
}
_OPTIONS = {
    "output": {"help": "folder to write to"},
    "weights": {"help": "weight hierarchy: a JSON file or folder, or a Parquet table"},
    "owners": {"help": "owner list: a .csv or .xlsx file, or a Parquet table"},
    "sheet": {
        "help": "sheet to read, by name or by position from 0 (default: %(default)s)"
    },
    "directorate": {"help": "keep only the files of this directorate (default: all)"},
    "community": {
        "help": "keep only this community, or all if empty (default: %(default)s)"
    },
    "pillar_count": {
        "type": int,
        "help": "pillars in the suggested hierarchy (default: %(default)s)",
    },
    "table_format": {
        "choices": list(score.TABLE_FORMATS),
        "help": "format of the tables (default: %(default)s)",
    },
    "name": {"help": "name of the report, before '_filtrado.xlsx'"},
    "rows_per_sheet": {
        "type": int,
        "help": "rows after which a sheet continues in a further workbook",
    },
    "waves": {
        "type": int,
        "help": "commit the files in this many steps (default: up to 16, by size)",
    },
    "copies_to": {
        "help": "folder for the repaired copies (default: beside their originals)"
    },
    "csv_folder": {
        "help": "subfolder whose files are the CSV ones (default: those that end in .csv)"
    },
    "any_extension": {
        "action": "store_true",
        "help": "take every file of a folder for a workbook",
    },
    "skip_invalid": {
        "action": "store_true",
        "help": "list unusable workbooks and go on without them",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and return the exit code: 0 on success, or 1 after printing an input error to stderr."""
    options = vars(_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("pillarcard").setLevel(logging.INFO)
    job = JOBS[options.pop("job")]
    try:
        job(build_session(), **options)
    except InputError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    print(f"Output written to {options['output']}")
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pillarcard", description="Weighted compliance scorecards on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        summary = job.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=job.__doc__)
        _, *params = signature(job).parameters.values()
        for param in params:
            if param.name in _INPUTS:
                subparser.add_argument(param.name, nargs="+", help=_INPUTS[param.name])
            else:
                kwargs = (
                    {"required": True}
                    if param.default is param.empty
                    else {"default": param.default}
                )
                subparser.add_argument(
                    f"--{param.name.replace('_', '-')}",
                    **_OPTIONS[param.name],
                    **kwargs,
                )
    return parser
