"""Replay each group's events through a finite state machine. Rejected events leave the state unchanged."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.common import holds, map_values
from tallyhouse.operators.groups import POSITION, SLICE, OrderedGroups

# Each small group is folded as a single array, so keep this limit low.
MAX_REPLAY_GROUP_ROWS = 256

_SLICE_ROWS = 256
_EFFECT = "_effect"
_EFFECTS = "_effects"
_STATE = "_state"
_TRAIL = "_trail"
_FIRST_LETTER = ord("A")


class StateMachine:
    """A state machine defined by the allowed transitions from each state to others. Each event requests a target state.

    Internally, a state is encoded as a character and an event as its *effect*: a string whose n-th character is the
    next state when the event is applied to the n-th state. Effects can be composed without knowing the initial state,
    so the slices of a large group can be processed in parallel.
    """

    def __init__(
        self, transitions: Mapping[str | None, Collection[str]], start: str | None
    ) -> None:
        self._moves = transitions
        self._letters = {
            state: chr(_FIRST_LETTER + index) for index, state in enumerate(transitions)
        }
        self._no_effect = "".join(self._letters.values())
        self._start = self._letters[start]

    def allows(self, state: Column, target_state: Column) -> Column:
        """Check whether ``state`` can transition to ``target_state``. Always false for an unknown state."""
        is_allowed = F.when(
            state.isNull(),
            target_state.isin(*self._moves[None]) if None in self._moves else False,
        )
        for source, targets in self._moves.items():
            if source is not None and targets:
                is_allowed = is_allowed.when(
                    state == source, target_state.isin(*targets)
                )
        return holds(is_allowed)

    def run(self, events: OrderedGroups, target_state: Column) -> OrderedGroups:
        """Add ``state_before`` and ``accepted`` to events that were grouped with ``limit=MAX_REPLAY_GROUP_ROWS``."""
        effects = {
            target: "".join(
                self._letters[target if target in allowed else state]
                for state, allowed in self._moves.items()
            )
            for target in self._moves
            if target is not None
        }
        state_by_code = {
            code: state for state, code in self._letters.items() if state is not None
        }
        effect = F.coalesce(map_values(target_state, effects), F.lit(self._no_effect))
        return (
            self._with_state(events.with_columns(**{_EFFECT: effect}))
            .with_columns(
                state_before=map_values(_STATE, state_by_code),
                accepted=_apply_transition(F.col(_STATE), F.col(_EFFECT))
                != F.col(_STATE),
            )
            .map(lambda df: df.drop(_EFFECT, _STATE))
        )

    def _with_state(self, events: OrderedGroups) -> OrderedGroups:
        def replay_small_groups(_: DataFrame) -> DataFrame:
            return events.fold_light(
                _STATE, F.col(_EFFECT), F.lit(self._start), _apply_transition
            )

        def with_state_history(slices: OrderedGroups) -> DataFrame:
            """Add a string encoding each slice's sequence of states, starting with its initial state."""
            history = F.aggregate(
                _EFFECTS,
                _STATE,
                lambda acc, effect: F.concat(_apply_transition(acc, effect), acc),
            )
            return (
                self._with_state(slices)
                .rows()
                .withColumn(_TRAIL, F.reverse(history))
                .drop(_STATE)
            )

        def replay_large_groups(_: DataFrame) -> DataFrame:
            effects = F.sort_array(F.collect_list(F.struct(POSITION, _EFFECT)))[_EFFECT]
            summary = {
                _EFFECTS: effects,
                _EFFECT: F.aggregate(effects, F.lit(self._no_effect), self._chain),
            }
            sliced, window = events.in_slices(
                _SLICE_ROWS, summary, with_state_history, events.limit
            )
            state = F.substr(_TRAIL, F.count("*").over(window) + 1, F.lit(1))
            return sliced.withColumn(_STATE, state).drop(SLICE, _TRAIL)

        return events.map(replay_small_groups, replay_large_groups)

    def _chain(self, first: Column, second: Column) -> Column:
        return F.call_function("translate", first, F.lit(self._no_effect), second)


def _apply_transition(state: Column, effect: Column) -> Column:
    """Return the next state after applying ``effect``. Only the first character of ``state`` is used."""
    return F.substr(effect, F.ascii(state) - (_FIRST_LETTER - 1), F.lit(1))
