"""Column expressions shared by the jobs: payload parsing, the event
contract, event-time parsing, message keys and report formatting."""
