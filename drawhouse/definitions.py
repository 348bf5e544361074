"""What the jobs return, stated a second time in plain SQL so that tests can compare the two.

A job's statement lies in the ``sql`` folder beside its module, under the job's name. It is written
for DuckDB, with each input table as a view, and favours being obviously right over being fast.
"""

from importlib.resources import files

_SHARED_RELATIONS = (("sources", "parsed_lines"), ("model", "star_schema"))


def definition(package: str, name: str) -> str:
    """The complete statement for a job of one of this library's packages."""
    return with_shared_relations(_read(package, name))


def has_definition(package: str, name: str) -> bool:
    """Whether a job's result is fixed, and so has a statement."""
    return _sql_path(package, name).is_file()


def with_shared_relations(statement: str) -> str:
    """Expand a statement's ``-- include <package>/<name>`` lines and give it the shared relations.

    Those are the parsed files, the staged feeds, and the dimensions and facts.
    """
    shared = ",\n".join(_read(package, name) for package, name in _SHARED_RELATIONS)
    return f"WITH\n{shared}\nSELECT * FROM (\n{_expand_includes(statement)}\n)"


def _sql_path(package: str, name: str):
    return files(f"drawhouse.{package}") / "sql" / f"{name}.sql"


def _read(package: str, name: str) -> str:
    return _expand_includes(_sql_path(package, name).read_text(encoding="utf-8"))


def _expand_includes(statement: str) -> str:
    lines = []
    for line in statement.splitlines():
        _, directive, target = line.partition("-- include ")
        lines.append(_read(*target.split("/")) if directive else line)
    return "\n".join(lines)
