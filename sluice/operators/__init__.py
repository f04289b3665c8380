"""Table operators: newest versions, selection, enrichment, conformance, rules, verdicts, routing, summary and retention."""
