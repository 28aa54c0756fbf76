"""Table schemas, readers, input checks and table sinks."""

from tillsight.sources.schemas import SCHEMAS
from tillsight.sources.tables import Inputs, read_inputs, read_table, validate_inputs

__all__ = ["SCHEMAS", "Inputs", "read_inputs", "read_table", "validate_inputs"]
