-- The item order that each lab declares for each instrument that needs one.
UNPIVOT (SELECT lab, bisbas_order AS bisbas, bfi_order AS bfi, panas_order AS panas,
                stai_order AS stai_state, stai_order AS stai_trait FROM labs)
ON bisbas, bfi, panas, stai_state, stai_trait INTO NAME instrument VALUE declared_order
