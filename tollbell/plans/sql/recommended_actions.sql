SELECT cards.* EXCLUDE (source_table), rule_id, mitigation, follow_up
FROM {{root_causes}} AS cards
LEFT JOIN (
    FROM playbook WHERE rule_id IN (SELECT max(rule_id) FROM playbook GROUP BY cause_family)
) ON cause_family = family
