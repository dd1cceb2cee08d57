"""Exceptions that abort a job. Invalid rows never raise; they are quarantined or reported instead."""


class TallyhouseError(Exception):
    """Base class for all Tallyhouse exceptions."""


class ConfigurationError(TallyhouseError):
    """A required setting is missing or invalid."""


class ConcurrentWriteError(TallyhouseError):
    """Another run modified a table after this run read it. Nothing was committed; retry the job."""


class IntegrityError(TallyhouseError):
    """Continuing would create, lose or misallocate money."""


class UnbalancedLedgerError(IntegrityError):
    """The debits and credits of at least one journal do not balance."""


class MislabelledFileError(IntegrityError):
    """The records in a landing file do not match its file name."""
