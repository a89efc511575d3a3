SELECT feature_no, code, nom, block,
    coalesce(leaders.share, 0.3) AS share,
    coalesce(colour, '#cccccc') AS fill,
    0.35 + 0.55 * coalesce(leaders.share, 0.3) AS opacity
FROM department_shapes
LEFT JOIN department_leaders AS leaders ON code = department_code
LEFT JOIN block_styles USING (block)
