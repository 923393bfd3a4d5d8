"""Reference queries, in DuckDB SQL, that define each job's expected output.

Each is named after its job and stored in the adjacent `sql` directory. They favor clarity over
scale, and the tests compare job output against them. `{{name}}` includes another query file.
"""

import re
from pathlib import Path

SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}

# Surrogate key column by job. Its values are arbitrary, so the reference queries omit it.
SURROGATE_IDS = {
    "dim_video_load": "id_video",
    "dim_date_load": "id_fecha",
    "dim_platform_load": "id_plataforma",
    "warehouse_initial_load": "id_fact",
    "warehouse_incremental_load": "id_fact",
}


def spec_sql(name: str) -> str:
    """Return `<name>.sql` with includes expanded. It queries views named after the input tables."""
    sql = SQL_FILES[name].read_text(encoding="utf-8").strip()
    return re.sub(r"\{\{(\w+)\}\}", lambda match: spec_sql(match[1]), sql)
