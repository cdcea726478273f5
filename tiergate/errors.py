"""Exception types that callers can catch and handle separately."""


class GateError(Exception):
    """Base class for this library's exceptions."""


class SchemaMismatchError(GateError):
    """A declared column is missing from a table or has the wrong type."""


class LoadRejectedError(GateError):
    """A load does not fit the target table or has too many errors; existing data is unchanged."""


class RulesMismatchError(GateError):
    """A job's validation rules differ from those used to build the tiers; nothing is changed."""


class IntegrityError(GateError):
    """Tables about to be published are inconsistent with each other or with their source."""


class IncompleteLoadError(GateError):
    """A database table's row count does not match the number of rows written to it."""


class NondeterministicInputError(GateError):
    """Two reads of the same table returned different rows or different partitioning."""


class NotPublishedError(GateError):
    """The requested table does not exist at the destination."""


class ConcurrentCommitError(GateError):
    """Another job committed to the same destination first; none of this job's output is visible."""
