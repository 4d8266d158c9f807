SELECT procedimiento AS flow, from_state, to_state, prob FROM procedure_transitions
