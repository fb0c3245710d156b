-- with: enriched
WITH @TRAINING_ROWS
SELECT purchase_id, slots FROM slotted
