"""Reference SQL definitions of job results.

A ``.sql`` file next to a job defines its expected result in DuckDB's dialect, favoring simplicity over
scalability. The tests compare each job with its definition. ``${name}`` expands to the definition of that name.
"""

from pathlib import Path
from string import Template


def load_definitions(*extra_dirs: Path) -> dict[str, str]:
    """Load all definitions from the package and ``extra_dirs``, keyed by name, with placeholders expanded."""
    sql_files = (
        file
        for directory in (Path(__file__).parent, *extra_dirs)
        for file in directory.rglob("*.sql")
    )
    templates = {
        file.stem: Template(file.read_text(encoding="utf-8").strip())
        for file in sql_files
    }

    def render_sql(name: str) -> str:
        template = templates[name]
        return template.substitute(
            {ref: f"({render_sql(ref)})" for ref in template.get_identifiers()}
        )

    return {name: render_sql(name) for name in templates}
