-- Every trip for the classifier, and the tipped ones again for the regressor.
SELECT 'classifier' AS stage, * FROM model_table
UNION ALL
SELECT 'regressor', * FROM model_table WHERE tip_given = 1
